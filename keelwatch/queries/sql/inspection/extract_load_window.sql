WITH spans AS (
    SELECT feed, seq,
           coalesce(f['recorded_at'].time::DATE, f['period_date'].date,
                    IF(job_feed = 'history', f['closed_at'].time::DATE, NULL)) AS own_date,
           coalesce(own_date, f['departure_date'].time::DATE,
                    IF(feed = 'raw_qhse', f['due_date'].date - 30, NULL), '2026-05-30') AS begins,
           coalesce(own_date, f['arrival_date'].time::DATE, '2026-05-30') AS ends
    FROM typed_records
    WHERE position IS NULL
      AND feed IN ('raw_running_hours', 'raw_jobs', 'raw_rest_hours', 'raw_voyages', 'raw_qhse')
)
SELECT feed, seq, begins <= '2026-05-30' AND ends >= '2026-05-23' AS in_delta,
       begins <= '2026-05-30' AND ends >= '2000-01-01' AS in_full
FROM spans
