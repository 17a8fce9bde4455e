WITH facts AS (
    SELECT * FROM (
        SELECT fetched_at, vessel_id, 'job ' || status AS fact, NULL::INT AS remaining
            FROM job_records
        UNION ALL SELECT fetched_at, vessel_id, 'certificate ' || status, days_until_expiry
            FROM certificate_records
        UNION ALL SELECT fetched_at, vessel_id, 'report ' || status, NULL FROM qhse_records
        UNION ALL SELECT fetched_at, vessel_id, 'member', NULL
            FROM crew_records WHERE contract_end IS NOT NULL
        UNION ALL SELECT fetched_at, vessel_id, 'shortage', NULL
            FROM stock_records WHERE below_minimum
    ) WHERE fetched_at::DATE = '2026-05-30'
    UNION ALL BY NAME SELECT vessel_id, 'violation' AS fact FROM direct_rest_violations
    UNION ALL BY NAME SELECT vessel_id, recorded_at, hours_value, delta_hours
        FROM direct_running_hours
)
SELECT vessel_id, vessel_name, DATE '2026-05-30' AS kpi_date,
       coalesce(max(hours_value), 0)::DECIMAL(20, 2) AS engine_hours_total,
       coalesce(sum(delta_hours) FILTER (recorded_at >= '2026-05-23'), 0)::DECIMAL(20, 2)
           AS engine_hours_last_7d,
       count(*) FILTER (fact = 'job open') AS jobs_open,
       count(*) FILTER (fact = 'job overdue') AS jobs_overdue,
       count(*) FILTER (fact = 'certificate valid') AS certs_valid,
       count(*) FILTER (remaining BETWEEN 0 AND 30) AS certs_expiring_30d,
       count(*) FILTER (remaining BETWEEN 0 AND 7) AS certs_expiring_7d,
       count(*) FILTER (fact = 'certificate expired') AS certs_expired,
       count(*) FILTER (fact = 'violation') AS rest_violations_30d,
       count(*) FILTER (fact = 'member') AS crew_onboard,
       count(*) FILTER (fact = 'shortage') AS parts_below_min,
       count(*) FILTER (fact = 'report open') AS qhse_open,
       count(*) FILTER (fact = 'report overdue') AS qhse_overdue
FROM listed_vessels LEFT JOIN facts USING (vessel_id)
GROUP BY ALL
