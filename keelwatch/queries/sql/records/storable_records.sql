-- The entity records, with the first run after which a load could accept each one and its parents.
WITH ships AS (SELECT vessel_id, min(fetched_at) AS since FROM vessel_records GROUP BY ALL),
on_board AS (
    SELECT r.*, greatest(fetched_at, since) AS since
    FROM entity_records r LEFT JOIN ships USING (vessel_id)
), owners AS (
    SELECT IF(entity = 'components', 'running_hours', 'rest_hours') AS entity, key_id,
           min(since) AS since
    FROM on_board
    WHERE accepted AND entity IN ('components', 'crew_members')
    GROUP BY ALL
)
SELECT r.* EXCLUDE (since), IF(accepted, greatest(r.since, o.since), NULL) AS storable_from
FROM on_board r LEFT JOIN owners o USING (entity, key_id)
