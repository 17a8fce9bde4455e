-- Every record of the eleven feeds once. doc is null for a malformed one.
SELECT DISTINCT * EXCLUDE (payload),
       CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
FROM (
    SELECT 'raw_vessels' AS feed, * FROM raw_vessels
    UNION ALL BY NAME SELECT 'raw_components' AS feed, * FROM raw_components
    UNION ALL BY NAME SELECT 'raw_running_hours' AS feed, * FROM raw_running_hours
    UNION ALL BY NAME SELECT 'raw_jobs' AS feed, * FROM raw_jobs
    UNION ALL BY NAME SELECT 'raw_certificates' AS feed, * FROM raw_certificates
    UNION ALL BY NAME SELECT 'raw_crew' AS feed, * FROM raw_crew
    UNION ALL BY NAME SELECT 'raw_contracts' AS feed, * FROM raw_contracts
    UNION ALL BY NAME SELECT 'raw_rest_hours' AS feed, * FROM raw_rest_hours
    UNION ALL BY NAME SELECT 'raw_voyages' AS feed, * FROM raw_voyages
    UNION ALL BY NAME SELECT 'raw_stock' AS feed, * FROM raw_stock
    UNION ALL BY NAME SELECT 'raw_qhse' AS feed, * FROM raw_qhse
)
