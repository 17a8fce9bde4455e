SELECT component_id, vessel_id, recorded_at, hours_text::DOUBLE AS hours_value, seq, fetched_at
FROM reading_records
