SELECT vessel_id, name, imo_number, flag, fetched_at AS synced_at, seq, fetched_at
FROM vessel_records
