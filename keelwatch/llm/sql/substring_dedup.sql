WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 11)) AS start, unnest(list_transform(
        range(1, len(w) - 11), lambda i: array_to_string(w[i:i + 12], ' ')
    )) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeats
), words AS (
    SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM texts
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT
    doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
