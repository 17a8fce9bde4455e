SELECT part_id, vessel_id, part_name, part_number, quantity, min_quantity, below_minimum, unit, seq,
       fetched_at
FROM stock_records
