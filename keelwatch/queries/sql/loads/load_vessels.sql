SELECT vessel_id, name, imo_number, flag, fetched_at AS synced_at
FROM vessel_records
QUALIFY seq = max(seq) OVER (PARTITION BY vessel_id)
