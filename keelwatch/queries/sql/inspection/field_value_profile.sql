WITH graded AS (
    SELECT feed, field, malformed AS broken, text IS NOT NULL AS sent,
           CASE kind WHEN 'id' THEN flag WHEN 'number' THEN number IS NOT NULL
                     WHEN 'date' THEN date IS NOT NULL ELSE time IS NOT NULL END AS readable
    FROM field_values
    WHERE position IS NULL
)
SELECT feed, field AS field_name, kind, count(*) FILTER (broken) AS malformed,
       count(*) FILTER (NOT broken AND NOT sent) AS missing,
       count(*) FILTER (sent AND NOT readable) AS unusable, count(*) FILTER (readable) AS usable
FROM field_spellings LEFT JOIN graded USING (feed, field)
WHERE kind NOT IN ('text', 'flag')
GROUP BY ALL
