SELECT vessel_id, vessel_name, kpi_date, rest_violations_30d
FROM kpi_vessel_daily
