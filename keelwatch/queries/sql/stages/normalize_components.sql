SELECT component_id, vessel_id, name, code, component_type, is_counter, seq, fetched_at
FROM component_records
