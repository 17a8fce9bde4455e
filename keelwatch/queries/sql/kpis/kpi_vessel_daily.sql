WITH facts AS (
    SELECT vessel_id, 'job ' || status AS fact FROM load_maintenance_jobs
    UNION ALL SELECT vessel_id, 'certificate ' || status FROM load_certificates
    UNION ALL SELECT vessel_id, 'report ' || status FROM load_qhse_reports
    UNION ALL SELECT vessel_id, 'member' FROM load_crew_members
    UNION ALL SELECT vessel_id, 'shortage' FROM load_parts WHERE below_minimum
    UNION ALL SELECT vessel_id, 'violation'
        FROM load_rest_violations JOIN load_crew_members USING (crew_member_id)
        WHERE period_date >= '2026-04-30'
)
SELECT vessel_id, vessel_name, DATE '2026-05-30' AS kpi_date,
       engine_hours_total, engine_hours_last_7d,
       count(*) FILTER (fact = 'job open') AS jobs_open,
       count(*) FILTER (fact = 'job overdue') AS jobs_overdue,
       count(*) FILTER (fact = 'certificate valid') AS certs_valid,
       count(*) FILTER (fact = 'certificate expiring_soon') AS certs_expiring_30d,
       count(*) FILTER (fact = 'certificate critical') AS certs_expiring_7d,
       count(*) FILTER (fact = 'certificate expired') AS certs_expired,
       count(*) FILTER (fact = 'violation') AS rest_violations_30d,
       count(*) FILTER (fact = 'member') AS crew_onboard,
       count(*) FILTER (fact = 'shortage') AS parts_below_min,
       count(*) FILTER (fact IN ('report open', 'report due_soon')) AS qhse_open,
       count(*) FILTER (fact = 'report overdue') AS qhse_overdue
FROM report_engine_hours LEFT JOIN facts USING (vessel_id)
GROUP BY ALL
