SELECT q.*, name AS vessel_name
FROM load_qhse_reports q JOIN load_vessels USING (vessel_id)
WHERE status <> 'closed'
