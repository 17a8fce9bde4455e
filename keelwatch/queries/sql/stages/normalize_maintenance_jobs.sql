SELECT job_id, component_id, vessel_id, job_name, status, due_date, closed_at, maintenance_type,
       coalesce(wide_target::VARCHAR::DOUBLE, target) AS hours_at_due, seq, fetched_at
FROM job_records
