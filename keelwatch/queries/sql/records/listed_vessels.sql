-- The vessels on the run date's list.
SELECT vessel_id, arg_max_null(name, seq) AS vessel_name
FROM vessel_records
WHERE fetched_at::DATE = '2026-05-30'
GROUP BY vessel_id
