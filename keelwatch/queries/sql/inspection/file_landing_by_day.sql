SELECT feed, fetched_at::DATE AS fetch_day, count(*) AS landed_rows, min(seq) AS first_seq,
       max(seq) AS last_seq, 0::BIGINT AS misfiled
FROM (
    SELECT 'raw_vessels' AS feed, seq, fetched_at FROM raw_vessels
    UNION ALL SELECT 'raw_components', seq, fetched_at FROM raw_components
    UNION ALL SELECT 'raw_running_hours', seq, fetched_at FROM raw_running_hours
    UNION ALL SELECT 'raw_jobs', seq, fetched_at FROM raw_jobs
    UNION ALL SELECT 'raw_certificates', seq, fetched_at FROM raw_certificates
    UNION ALL SELECT 'raw_crew', seq, fetched_at FROM raw_crew
    UNION ALL SELECT 'raw_contracts', seq, fetched_at FROM raw_contracts
    UNION ALL SELECT 'raw_rest_hours', seq, fetched_at FROM raw_rest_hours
    UNION ALL SELECT 'raw_voyages', seq, fetched_at FROM raw_voyages
    UNION ALL SELECT 'raw_stock', seq, fetched_at FROM raw_stock
    UNION ALL SELECT 'raw_qhse', seq, fetched_at FROM raw_qhse
)
GROUP BY ALL
