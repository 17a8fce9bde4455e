SELECT feed, field_name,
       CASE type WHEN 'VARCHAR' THEN 'string'
                 WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
                 WHEN 'DOUBLE' THEN 'number' ELSE lower(type) END AS json_type,
       count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       (feed, field_name) IN (SELECT (feed, unnest(spellings)) FROM field_spellings) AS known
FROM (SELECT feed, fetched_at, e.key AS field_name, e.type FROM landed_records, json_each(doc) AS e)
GROUP BY 1, 2, 3
