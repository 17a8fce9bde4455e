SELECT cert_id, vessel_id, crew_member_id, cert_type, cert_name, issued_at, expires_at, status,
       days_until_expiry, seq, fetched_at
FROM certificate_records
