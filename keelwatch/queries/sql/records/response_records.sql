-- The records inside whole response bodies.
SELECT seq, (generate_subscripts(docs, 1) - 1)::INT AS position, fetched_at, feed, vessel_id,
       page_no, coalesce(unnest(docs), 'null') AS doc
FROM (
    SELECT *, CASE WHEN json_type(whole) = 'ARRAY' THEN json_extract(whole, '$[*]')
                   WHEN len(json_keys(whole)) > 0 THEN [whole] END AS docs
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS whole FROM raw_responses)
)
