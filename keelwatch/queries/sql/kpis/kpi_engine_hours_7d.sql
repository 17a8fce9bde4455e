SELECT vessel_id, vessel_name, kpi_date, engine_hours_last_7d
FROM kpi_vessel_daily
