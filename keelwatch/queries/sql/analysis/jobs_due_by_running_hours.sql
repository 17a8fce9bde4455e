SELECT job_id, j.vessel_id, j.component_id, status, hours_at_due,
       arg_max(hours_value, recorded_at) AS current_hours,
       hours_at_due - current_hours AS hours_left,
       coalesce(hours_left <= 0, false) AS due_by_hours,
       min(recorded_at) FILTER (hours_value >= hours_at_due) AS reached_at
FROM load_maintenance_jobs j
LEFT JOIN load_running_hours r
       ON r.component_id = j.component_id AND recorded_at <= '2026-05-30 03:00'
WHERE status <> 'done' AND hours_at_due IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
