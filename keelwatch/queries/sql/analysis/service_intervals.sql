SELECT job_id, j.component_id, closed_at, hours_value AS hours_at_closing,
       lag(job_id) OVER w AS previous_job_id,
       hours_value - lag(hours_value) OVER w AS hours_since_previous
FROM (SELECT * FROM load_maintenance_jobs WHERE closed_at IS NOT NULL AND component_id <> '') j
ASOF LEFT JOIN load_running_hours r ON r.component_id = j.component_id AND closed_at >= recorded_at
WINDOW w AS (PARTITION BY j.component_id ORDER BY closed_at, job_id)
