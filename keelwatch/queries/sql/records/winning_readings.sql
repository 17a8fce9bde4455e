SELECT * FROM reading_records
WHERE accepted
QUALIFY seq = min(seq) OVER (PARTITION BY component_id, recorded_at)
