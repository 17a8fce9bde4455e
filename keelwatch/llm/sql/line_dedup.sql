WITH site_pages AS (
    SELECT *, coalesce(source, '') AS site, count(*) OVER (PARTITION BY coalesce(source, '')) AS total
    FROM documents
), lines AS (
    SELECT doc_id, site, total, line, number, trim(line, E' \t\f\r' || chr(11)) AS bare
    FROM site_pages, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, number)
), boilerplate AS (
    SELECT site, bare, true AS removed FROM lines WHERE bare <> ''
    GROUP BY site, bare, total
    HAVING count(DISTINCT doc_id) >= 2 AND 100 * count(DISTINCT doc_id) > 2 * total
), cleaned AS (
    SELECT
        doc_id, count(*) AS n_lines, count(removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS kept_text
    FROM lines LEFT JOIN boilerplate USING (site, bare) GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, kept_text
FROM documents LEFT JOIN cleaned USING (doc_id)
