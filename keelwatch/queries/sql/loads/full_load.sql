WITH counted AS (
    SELECT entity, raw_records, count(seq) AS transformed,
           count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (accepted) AS submitted,
           count(DISTINCT (key_id, key_rest)) FILTER (accepted) AS "stored"
    FROM entity_feeds LEFT JOIN entity_records USING (entity)
    GROUP BY ALL
)
SELECT coalesce(entity, 'total') AS entity, sum(COLUMNS(* EXCLUDE (entity)))::BIGINT, true AS ok
FROM counted
GROUP BY ROLLUP (entity)
