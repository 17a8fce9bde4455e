SELECT vessel_id, bool_or(feed = 'stored') AS "stored",
       vessel_id IN (SELECT vessel_id FROM requestable_vessels) AS requestable,
       count(*) FILTER (feed = 'raw_components') AS components,
       count(*) FILTER (feed = 'raw_running_hours') AS running_hours,
       count(*) FILTER (feed = 'raw_jobs') AS jobs,
       count(*) FILTER (feed = 'raw_certificates') AS certificates,
       count(*) FILTER (feed = 'raw_rest_hours') AS rest_hours,
       count(*) FILTER (feed = 'raw_voyages') AS voyages,
       count(*) FILTER (feed = 'raw_stock') AS stock,
       count(*) FILTER (feed = 'raw_qhse') AS qhse
FROM (
    SELECT vessel_id, feed FROM landed_records WHERE vessel_id IS NOT NULL
    UNION ALL SELECT vessel_id, 'stored' FROM load_vessels
)
GROUP BY vessel_id
