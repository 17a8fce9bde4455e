SELECT entity, reason, count(*) AS records, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM (
    SELECT entity, seq, column_name || ':' || rule AS reason FROM check_row_constraints
    UNION ALL SELECT entity, seq, column_name || ':unknown_parent' FROM check_foreign_keys
)
JOIN entity_records USING (entity, seq)
GROUP BY ALL
