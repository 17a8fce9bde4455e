SELECT t.*, name AS vessel_name, IF(arrival_date IS NULL, 'active', 'completed') AS status
FROM load_voyages t JOIN load_vessels USING (vessel_id)
