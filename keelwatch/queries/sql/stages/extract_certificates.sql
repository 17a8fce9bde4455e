SELECT seq, fetched_at, vessel_id, f['cert_id'].id AS cert_id,
       f['crew_member_id'].id AS crew_member_id, f['cert_type'].text AS cert_type,
       f['cert_name'].text AS cert_name, f['issued_at'].date AS issued_at,
       f['expires_at'].date AS expires_at
FROM tonights_records
WHERE feed = 'raw_certificates'
