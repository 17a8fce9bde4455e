SELECT seq, fetched_at, f['report_id'].id AS report_id, vessel_id,
       f['report_type'].text AS report_type, f['title'].text AS title,
       f['due_date'].date AS due_date, f['closed_at'].time AS closed_at,
       CASE WHEN closed_at IS NOT NULL THEN 'closed'
            WHEN due_date - fetched_at::DATE BETWEEN 0 AND 30 THEN 'due_soon'
            ELSE IF(due_date < fetched_at::DATE, 'overdue', 'open') END AS status,
       coalesce(f['priority'].text, 'normal') AS priority,
       vessel_id IN (SELECT vessel_id FROM vessel_records) AS accepted
FROM typed_records
WHERE feed = 'raw_qhse' AND f['report_id'].flag
