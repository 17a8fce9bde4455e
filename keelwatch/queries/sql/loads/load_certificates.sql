SELECT cert_id, first(vessel_id) OVER w AS vessel_id,
       first(crew_member_id) OVER w AS crew_member_id,
       cert_type, cert_name, issued_at, expires_at, status, days_until_expiry
FROM certificate_records
WHERE accepted
WINDOW w AS (PARTITION BY cert_id ORDER BY seq)
QUALIFY lead(seq) OVER w IS NULL
