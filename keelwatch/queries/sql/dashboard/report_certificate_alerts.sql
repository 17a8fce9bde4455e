SELECT cert_id, vessel_name, cert_name, expires_at, status, days_until_expiry
FROM report_certificates
WHERE days_until_expiry <= 7
