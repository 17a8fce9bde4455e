WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS b FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(b) - 48)) AS start, unnest(list_transform(
        range(1, len(b) - 48), lambda i: encode(text)[i:i + 49]
    )) AS run
    FROM texts JOIN documents USING (doc_id)
), repeats AS (
    SELECT doc_id, start FROM runs
    JOIN (SELECT run, min(doc_id) AS earliest FROM runs GROUP BY run) USING (run)
    WHERE doc_id > earliest
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats
), spans AS (
    SELECT doc_id, count(*) AS n_spans FROM removed
    ANTI JOIN (SELECT doc_id, place + 1 AS place FROM removed) USING (doc_id, place) GROUP BY doc_id
), octets AS (
    SELECT doc_id, unnest(range(1, len(b) + 1)) AS place, unnest(b) AS octet FROM texts
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(octet, '' ORDER BY place) AS kept_hex
    FROM octets ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT
    doc_id, len(b) AS n_bytes, len(b) - coalesce(n, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept_hex, ''))) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id) LEFT JOIN spans USING (doc_id)
