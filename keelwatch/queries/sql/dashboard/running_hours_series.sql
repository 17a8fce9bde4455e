SELECT vessel_name || ' — ' || component_name AS label, recorded_at, hours_value
FROM report_running_hours
