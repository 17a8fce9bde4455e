SELECT * FROM load_running_hours
QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY vessel_id, component_id)
