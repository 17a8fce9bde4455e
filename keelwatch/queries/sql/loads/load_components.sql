SELECT component_id, vessel_id, name, code, component_type, is_counter
FROM component_records
WHERE accepted
QUALIFY seq = max(seq) OVER (PARTITION BY component_id)
