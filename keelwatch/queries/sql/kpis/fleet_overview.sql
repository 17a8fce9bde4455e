SELECT * EXCLUDE (vessel_id, kpi_date, certs_expiring_30d, crew_onboard, qhse_open)
FROM kpi_vessel_daily
