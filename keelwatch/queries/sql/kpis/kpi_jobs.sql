SELECT vessel_id, vessel_name, kpi_date, jobs_open, jobs_overdue
FROM kpi_vessel_daily
