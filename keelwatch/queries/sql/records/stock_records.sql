SELECT seq, fetched_at, f['part_id'].id AS part_id, vessel_id, f['part_name'].text AS part_name,
       f['part_number'].text AS part_number,
       list_bool_and([n.text IS NULL OR n.number IS NOT NULL
                      FOR n IN [f['quantity'], f['min_quantity']]]) AS readable,
       IF(readable, trunc(f['quantity'].number), NULL) AS quantity,
       coalesce(IF(readable, trunc(f['min_quantity'].number), NULL), 2) AS min_quantity,
       coalesce(quantity < min_quantity, false) AS below_minimum,
       coalesce(f['unit'].text, 'pcs') AS unit,
       try_cast(coalesce(quantity, 0) AS INT) IS NOT NULL
           AND try_cast(min_quantity AS INT) IS NOT NULL
           AND vessel_id IN (SELECT vessel_id FROM vessel_records) AS accepted
FROM typed_records
WHERE feed = 'raw_stock' AND f['part_id'].flag
