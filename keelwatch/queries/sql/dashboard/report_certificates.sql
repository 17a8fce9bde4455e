SELECT c.*, name AS vessel_name FROM load_certificates c JOIN load_vessels USING (vessel_id)
