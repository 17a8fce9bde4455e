SELECT vessel_id, vessel_name, kpi_date, certs_valid, certs_expiring_30d, certs_expiring_7d,
       certs_expired
FROM kpi_vessel_daily
