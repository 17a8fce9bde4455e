WITH RECURSIVE finite AS (
    SELECT * FROM embeddings WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scaled AS (
    SELECT vec_id, (place - 1) // (len(embedding) // 8) AS part, place,
           floor(4096 * component::DOUBLE)::BIGINT AS x
    FROM finite, unnest(embedding) WITH ORDINALITY AS listed(component, place)
), seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM finite QUALIFY entry < 16
), codebooks AS (
    SELECT 0 AS step, entry, place, x AS y FROM scaled JOIN seeds USING (vec_id)
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
            FROM scaled JOIN codebooks USING (place) GROUP BY ALL
        ), nearest AS (
            SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry
            FROM distances GROUP BY ALL
        ), means AS (
            SELECT entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM nearest JOIN scaled USING (vec_id, part) GROUP BY ALL
        )
        SELECT step + 1, entry, place, coalesce(mean, y)
        FROM codebooks LEFT JOIN means USING (entry, place) WHERE step < 6
    )
), trained AS (
    SELECT DISTINCT part, entry, place, y FROM codebooks JOIN scaled USING (place) WHERE step = 6
), assigned AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM scaled JOIN trained USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM trained) AS codebooks_sha256
FROM assigned JOIN finite USING (vec_id)
GROUP BY vec_id, label
