SELECT p.*, name AS vessel_name, IF(quantity > 0, 'low', 'out') AS alert_level
FROM load_parts p JOIN load_vessels USING (vessel_id)
WHERE below_minimum
