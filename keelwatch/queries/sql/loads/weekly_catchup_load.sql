WITH series AS (
    SELECT *, (fetched_at::DATE - event_at::DATE)::INT AS days_late
    FROM (
        SELECT 'running_hours' AS entity, component_id AS subject_id, recorded_at AS event_at,
               hours_value AS hours, fetched_at, seq
        FROM reading_records WHERE accepted
        UNION ALL
        SELECT 'rest_hours', crew_member_id, period_date::TIMESTAMP, actual::DECIMAL(10, 2),
               fetched_at, seq
        FROM violation_records WHERE accepted
    )
)
SELECT * EXCLUDE (seq)
FROM series
ANTI JOIN (SELECT * FROM series WHERE days_late BETWEEN 0 AND 7 OR fetched_at < '2026-04-27')
    USING (entity, subject_id, event_at)
WHERE event_at::DATE BETWEEN '2000-01-01' AND '2026-05-30'
QUALIFY seq = min(seq) OVER (PARTITION BY entity, subject_id, event_at)
