SELECT seq, fetched_at, vessel_id, f['report_id'].id AS report_id,
       f['report_type'].text AS report_type, f['title'].text AS title,
       f['due_date'].date AS due_date, f['closed_at'].time AS closed_at,
       f['priority'].text AS priority
FROM tonights_records
WHERE feed = 'raw_qhse'
