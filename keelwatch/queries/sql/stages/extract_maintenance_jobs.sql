SELECT seq, fetched_at, vessel_id, job_feed, f['job_id'].id AS job_id,
       f['component_id'].id AS component_id, f['job_name'].text AS job_name,
       f['due_date'].date AS due_date, f['closed_at'].time AS closed_at,
       f['maintenance_type'].text AS maintenance_type, f['hours_at_due'].number AS hours_at_due
FROM tonights_records
WHERE feed = 'raw_jobs'
