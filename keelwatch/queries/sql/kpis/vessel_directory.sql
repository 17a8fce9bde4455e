SELECT vessel_id, name AS vessel_name,
       row_number() OVER (ORDER BY name NULLS LAST, vessel_id) AS position,
       count(*) OVER () AS fleet_size
FROM load_vessels
