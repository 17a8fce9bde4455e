WITH texts AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM lowered_documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w, least(len(w), 10) AS width
    FROM benchmark WHERE len(w) > 0
), phrases AS (
    SELECT item, width, unnest(list_transform(
        range(1, len(w) - width + 2), lambda i: w[i:i + width - 1]
    )) AS phrase
    FROM items
), places AS (
    SELECT doc_id, unnest(range(1, len(w) + 1)) AS start,
        unnest(list_transform(range(1, len(w) + 1), lambda i: w[i:i + 10])) AS ahead
    FROM texts
), matches AS (
    SELECT doc_id, item, start, width, ahead[1:width] = phrase AS exact
    FROM places JOIN phrases ON ahead[1] = phrase[1]
    WHERE CASE WHEN phrase[width] IN (ahead[width], ahead[width + 1]) THEN list_contains(
        list_transform(range(1, width + 1), lambda n: ahead[1:n] || ahead[n + 2:width + 1]), phrase
    ) END
), found AS (
    SELECT
        doc_id,
        len(list_distinct(flatten(list(range(start, start + width)) FILTER (exact)))) AS n_hit,
        count(DISTINCT item) FILTER (exact) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) FILTER (exact) AS listed,
        count(DISTINCT item) - n_items AS n_near_items
    FROM matches GROUP BY doc_id
)
SELECT
    doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated,
    coalesce(n_near_items, 0) AS n_near_items
FROM texts LEFT JOIN found USING (doc_id)
