SELECT entity, key_id, key_rest, count(*) AS records, count(DISTINCT fetched_at) AS runs,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM entity_records
WHERE key_rest IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
