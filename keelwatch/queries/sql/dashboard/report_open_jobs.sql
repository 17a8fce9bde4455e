SELECT j.*, name AS vessel_name
FROM load_maintenance_jobs j JOIN load_vessels USING (vessel_id)
WHERE status <> 'done'
