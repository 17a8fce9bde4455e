SELECT job_id, count(*) AS postponements, sum(due_date - was_due)::BIGINT AS days_postponed,
       count(*) FILTER (was_due < fetched_at::DATE) AS when_overdue,
       arg_max(fetched_at, seq) AS last_postponed_at
FROM (
    SELECT *, lag(due_date IGNORE NULLS) OVER (PARTITION BY job_id ORDER BY seq) AS was_due
    FROM job_records
    WHERE accepted
)
WHERE due_date > was_due
GROUP BY job_id
