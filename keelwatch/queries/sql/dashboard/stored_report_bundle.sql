SELECT report, vessel_name, count(*) AS row_count
FROM (
    SELECT 'kpi' AS report, vessel_name FROM kpi_vessel_daily
    UNION ALL SELECT 'certs', vessel_name FROM report_certificates
    UNION ALL SELECT 'jobs', vessel_name FROM report_open_jobs
    UNION ALL SELECT 'hours', vessel_name FROM report_running_hours
    UNION ALL SELECT 'violations', vessel_name FROM report_rest_violations
    UNION ALL SELECT 'parts', vessel_name FROM report_low_stock
    UNION ALL SELECT 'qhse', vessel_name FROM report_open_qhse
    UNION ALL SELECT 'voyages', vessel_name FROM report_voyages
    UNION ALL SELECT 'crew', vessel_name FROM report_crew_contracts
)
GROUP BY ALL
