-- Certificates from the feed and from whole responses.
SELECT seq, position, page_no, fetched_at, f['cert_id'].id AS cert_id, vessel_id,
       f['crew_member_id'].id AS crew_member_id, f['cert_type'].text AS cert_type,
       f['cert_name'].text AS cert_name, f['issued_at'].date AS issued_at,
       f['expires_at'].date AS expires_at,
       (expires_at - fetched_at::DATE)::INT AS days_until_expiry,
       CASE WHEN expires_at IS NULL THEN 'unknown'
            WHEN days_until_expiry BETWEEN 0 AND 7 THEN 'critical'
            WHEN days_until_expiry BETWEEN 8 AND 30 THEN 'expiring_soon'
            ELSE IF(days_until_expiry < 0, 'expired', 'valid') END AS status,
       vessel_id IN (SELECT vessel_id FROM vessel_records) AS accepted
FROM typed_records
WHERE feed = 'raw_certificates' AND f['cert_id'].flag
