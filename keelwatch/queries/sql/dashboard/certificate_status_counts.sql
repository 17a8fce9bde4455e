SELECT status, count(cert_id) AS certificates
FROM (VALUES ('valid'), ('expiring_soon'), ('critical'), ('expired')) AS shown(status)
FULL JOIN load_certificates USING (status)
GROUP BY ALL
