SELECT r.*
FROM typed_records r LEFT JOIN extract_load_window USING (feed, seq)
WHERE position IS NULL AND fetched_at >= '2026-05-30' AND coalesce(in_delta, true)
  AND (vessel_id IS NULL
       OR vessel_id IN (SELECT vessel_id FROM requestable_vessels WHERE fetched_at >= '2026-05-30'))
