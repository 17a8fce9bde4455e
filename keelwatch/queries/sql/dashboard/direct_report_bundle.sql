WITH listed AS (
    SELECT 'certs' AS report, vessel_id, fetched_at FROM certificate_records
    UNION ALL SELECT 'jobs', vessel_id, fetched_at FROM job_records WHERE status <> 'done'
    UNION ALL SELECT 'parts', vessel_id, fetched_at FROM stock_records WHERE below_minimum
    UNION ALL SELECT 'qhse', vessel_id, fetched_at FROM qhse_records WHERE status <> 'closed'
    UNION ALL SELECT 'voyages', vessel_id, fetched_at FROM voyage_records
    UNION ALL SELECT 'crew', vessel_id, fetched_at FROM crew_records WHERE contract_end IS NOT NULL
), lines AS (
    SELECT report, vessel_id FROM listed WHERE fetched_at::DATE = '2026-05-30'
    UNION ALL SELECT 'kpi', vessel_id FROM listed_vessels
    UNION ALL SELECT 'hours', vessel_id FROM direct_running_hours
    UNION ALL SELECT 'violations', vessel_id FROM direct_rest_violations
)
SELECT report, vessel_id, vessel_name, count(*) AS row_count
FROM lines LEFT JOIN listed_vessels USING (vessel_id)
GROUP BY ALL
