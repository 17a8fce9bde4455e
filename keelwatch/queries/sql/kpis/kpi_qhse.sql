SELECT vessel_id, vessel_name, kpi_date, qhse_open, qhse_overdue
FROM kpi_vessel_daily
