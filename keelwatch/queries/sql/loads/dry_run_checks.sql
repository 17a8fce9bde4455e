SELECT entity, raw_records,
       (SELECT count(*) FROM entity_records r WHERE r.entity = e.entity) AS transformed,
       coalesce(found, 0) AS offending, found IS NULL AS passed
FROM entity_feeds e
LEFT JOIN (SELECT entity, count(*) AS found FROM check_invariants GROUP BY entity) USING (entity)
