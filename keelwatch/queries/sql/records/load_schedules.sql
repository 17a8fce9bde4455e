-- Two ways to group the fetches into loads. loaded_at is the clock of the load that takes a fetch.
WITH fetches AS (SELECT DISTINCT fetched_at FROM landed_records WHERE feed <> 'raw_voyages')
SELECT 'run by run' AS schedule, fetched_at, fetched_at AS loaded_at FROM fetches
UNION ALL
SELECT 'overnight', fetched_at,
       IF(fetched_at >= '2026-05-30', '2026-05-30 03:00', '2026-05-29 03:00')::TIMESTAMP
FROM fetches
