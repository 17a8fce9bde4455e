SELECT * FROM kpi_vessel_daily ORDER BY jobs_overdue DESC, certs_expired DESC, vessel_id LIMIT 10
