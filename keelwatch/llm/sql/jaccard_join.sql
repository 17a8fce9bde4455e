WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS w FROM lowered_documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 1) + 1), lambda i: array_to_string(w[i:i + 3], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes size_a ON size_a.doc_id = a.doc_id
    JOIN sizes size_b ON size_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, size_a.n, size_b.n
    HAVING 100 * count(*) >= 85 * (size_a.n + size_b.n - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    coalesce(n, 0) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = documents.doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
