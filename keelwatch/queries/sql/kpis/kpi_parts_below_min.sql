SELECT vessel_id, vessel_name, kpi_date, parts_below_min
FROM kpi_vessel_daily
