SELECT job_id, first(component_id) OVER w AS component_id, first(vessel_id) OVER w AS vessel_id,
       first(job_name) OVER w AS job_name, status, due_date, closed_at, maintenance_type,
       hours_at_due
FROM job_records
WHERE accepted
WINDOW w AS (PARTITION BY job_id ORDER BY seq)
QUALIFY lead(seq) OVER w IS NULL
