SELECT part_id, vessel_id, part_name, part_number, quantity::INT AS quantity,
       min_quantity::INT AS min_quantity, below_minimum, unit
FROM stock_records
WHERE accepted
QUALIFY seq = max(seq) OVER (PARTITION BY part_id, vessel_id)
