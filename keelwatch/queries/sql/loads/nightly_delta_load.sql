WITH taken AS (
    SELECT r.*, fetched_at >= '2026-05-30' AS tonight
    FROM storable_records r
    JOIN entity_feeds USING (entity)
    LEFT JOIN extract_load_window USING (feed, seq)
    WHERE NOT tonight OR coalesce(in_delta, true)
), per_key AS (
    SELECT entity, count(*) FILTER (tonight AND NOT accepted) AS refused,
           count(*) FILTER (tonight AND accepted) AS offered,
           arg_max(changeable, seq) FILTER (storable_from < '2026-05-30') AS earlier,
           arg_max(changeable, seq) FILTER (accepted AND tonight) AS later
    FROM taken
    GROUP BY entity, key_id, key_rest
)
SELECT entity, count(earlier) AS stored_before, coalesce(sum(refused), 0)::BIGINT AS rejected,
       coalesce(sum(offered), 0)::BIGINT AS submitted,
       count(later) FILTER (earlier IS NULL) AS inserted,
       count(*) FILTER (earlier <> later) AS updated,
       count(coalesce(earlier, later)) AS stored_after
FROM entity_feeds LEFT JOIN per_key USING (entity)
GROUP BY entity
