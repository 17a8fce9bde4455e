SELECT component_id, vessel_id, recorded_at, hours_value,
       hours_value - lag(hours_value) OVER (PARTITION BY component_id ORDER BY recorded_at)
           AS change_hours
FROM load_running_hours
QUALIFY abs(change_hours) >= 1000000
