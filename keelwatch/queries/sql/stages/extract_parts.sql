SELECT seq, fetched_at, vessel_id, f['part_id'].id AS part_id, f['part_name'].text AS part_name,
       f['part_number'].text AS part_number, f['quantity'].number AS quantity,
       f['min_quantity'].number AS min_quantity, f['unit'].text AS unit
FROM tonights_records
WHERE feed = 'raw_stock'
