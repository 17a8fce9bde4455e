SELECT vessel_id, vessel_name, kpi_date, crew_onboard
FROM kpi_vessel_daily
