WITH steps AS (
    SELECT j.*, changeable, j.fetched_at >= '2026-05-30' AS tonight
    FROM job_records j
    JOIN storable_records s ON entity = 'maintenance_jobs' AND s.seq = j.seq
    JOIN extract_load_window w ON feed = 'raw_jobs' AND w.seq = j.seq
    WHERE IF(tonight, j.accepted AND in_delta, storable_from < '2026-05-30')
)
SELECT job_id, first(component_id) OVER w AS component_id, first(vessel_id) OVER w AS vessel_id,
       first(job_name) OVER w AS job_name, status, due_date, closed_at, maintenance_type,
       hours_at_due,
       CASE WHEN NOT tonight THEN 'untouched'
            WHEN first(tonight) OVER w THEN 'inserted'
            WHEN changeable = arg_max(changeable, seq) FILTER (NOT tonight) OVER w THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM steps
WINDOW w AS (PARTITION BY job_id ORDER BY tonight, seq)
QUALIFY lead(seq) OVER w IS NULL
