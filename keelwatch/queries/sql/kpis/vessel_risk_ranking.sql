SELECT vessel_id, vessel_name,
       rank() OVER (ORDER BY jobs_overdue DESC, certs_expired DESC) AS risk_rank,
       engine_hours_total, jobs_open, jobs_overdue, certs_expired, certs_expiring_7d,
       certs_expiring_30d, rest_violations_30d, crew_onboard, parts_below_min, qhse_overdue
FROM kpi_vessel_daily
