SELECT seq, fetched_at, f['vessel_id'].id AS vessel_id, f['name'].text AS name,
       f['imo_number'].text AS imo_number, f['flag'].text AS flag
FROM typed_records
WHERE feed = 'raw_vessels' AND position IS NULL AND f['vessel_id'].flag
