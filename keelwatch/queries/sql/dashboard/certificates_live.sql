SELECT *, (expires_at - DATE '2026-05-30')::INT AS days_left_live,
       CASE WHEN expires_at >= '2026-06-30' THEN 'valid'
            WHEN expires_at >= '2026-06-07' THEN 'expiring_soon'
            WHEN expires_at >= '2026-05-30' THEN 'critical'
            ELSE IF(expires_at IS NULL, 'unknown', 'expired') END AS live_status
FROM load_certificates
