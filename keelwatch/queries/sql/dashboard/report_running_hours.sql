SELECT r.*, v.name AS vessel_name, c.name AS component_name
FROM load_running_hours r
JOIN load_vessels v USING (vessel_id)
JOIN load_components c USING (component_id)
