-- One row per record and field, read in every way. Response records are those with a position.
WITH chosen AS (
    SELECT * EXCLUDE (doc, spellings), doc IS NULL AS malformed,
           [v FOR v IN [json_extract(doc, '$.' || s) FOR s IN spellings]
              IF json_type(v) <> 'NULL'][1] AS value,
           value ->> '$' AS text
    FROM (
        SELECT * FROM landed_records
        UNION ALL BY NAME SELECT * REPLACE ('raw_' || feed AS feed) FROM response_records
    )
    JOIN field_spellings USING (feed)
), shaped AS (
    SELECT *,
           CASE json_type(value)
               WHEN 'VARCHAR' THEN text <> ''
               WHEN 'BOOLEAN' THEN text = 'true'
               WHEN 'ARRAY' THEN text <> '[]'
               WHEN 'OBJECT' THEN text <> '{}'
               ELSE coalesce(try_cast(text AS DOUBLE) <> 0, false)
           END AS flag,
           CASE WHEN kind = 'time' THEN regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['ymd', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) END AS t
    FROM chosen
)
SELECT * EXCLUDE (t, value),
       CASE WHEN flag THEN text END AS id,
       CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d')
            THEN try_cast(text[:10] AS DATE) END AS date,
       try_cast(t.ymd AS TIMESTAMP)
           + to_seconds(('0' || t.h)::INT * 3600 + ('0' || t.m)::INT * 60 + ('0' || t.s)::INT)
           + to_microseconds(rpad(t.fraction, 6, '0')::BIGINT)
           + to_minutes(IF(t.sign = '-', 1, -1)
                        * (('0' || t.zone_h)::INT * 60 + ('0' || t.zone_m)::INT)) AS time
FROM shaped
