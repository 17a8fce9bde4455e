WITH steps AS (
    SELECT *, false AS morning, status AS stored_status FROM load_certificates
    UNION ALL BY NAME
    SELECT *, true AS morning FROM all_certificate_records WHERE accepted AND position IS NOT NULL
)
SELECT cert_id, first(vessel_id) OVER w AS vessel_id,
       first(crew_member_id) OVER w AS crew_member_id,
       cert_type, cert_name, issued_at, expires_at, status, days_until_expiry,
       first(stored_status) OVER w AS previous_status,
       CASE WHEN first(morning) OVER w THEN 'inserted' WHEN morning THEN 'refreshed'
            ELSE 'untouched' END AS outcome
FROM steps
WINDOW w AS (PARTITION BY cert_id ORDER BY morning, fetched_at, page_no, seq, position)
QUALIFY lead(morning) OVER w IS NULL
