SELECT seq, fetched_at, f['job_id'].id AS job_id,
       coalesce(f['component_id'].id, '') AS component_id, vessel_id,
       f['job_name'].text AS job_name, f['due_date'].date AS due_date,
       f['closed_at'].time AS closed_at,
       CASE WHEN job_feed = 'history' OR closed_at IS NOT NULL THEN 'done'
            WHEN due_date < fetched_at::DATE THEN 'overdue'
            ELSE 'open' END AS status,
       coalesce(f['maintenance_type'].text, 'unknown') AS maintenance_type,
       nullif(f['hours_at_due'].number, 0) AS target,
       try_cast(target::VARCHAR AS DECIMAL(30, 2)) AS wide_target,
       try_cast(wide_target AS DECIMAL(10, 2)) AS hours_at_due,
       (target IS NULL OR hours_at_due IS NOT NULL)
           AND vessel_id IN (SELECT vessel_id FROM vessel_records) AS accepted
FROM typed_records
WHERE feed = 'raw_jobs' AND f['job_id'].flag
