SELECT vessel_id, vessel_name, kpi_date, engine_hours_total
FROM kpi_vessel_daily
