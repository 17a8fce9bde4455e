SELECT vessel_name, component_name, max(recorded_at) AS recorded_at,
       last(hours_value ORDER BY recorded_at, component_id) AS hours_value,
       last(delta_hours ORDER BY recorded_at, component_id) FILTER (delta_hours IS NOT NULL)
           AS delta_hours
FROM report_running_hours
WHERE vessel_name IS NOT NULL AND component_name IS NOT NULL
GROUP BY ALL
