-- A delta is filled in the first run in which the reading and any earlier one are both present.
WITH readings AS (
    SELECT component_id, recorded_at, hours_value,
           hours_value - lag(hours_value) OVER w AS true_delta,
           greatest(fetched_at,
                    min(fetched_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               AS run
    FROM winning_readings
    WINDOW w AS (PARTITION BY component_id ORDER BY recorded_at)
), replayed AS (
    SELECT run, component_id, recorded_at,
           hours_value - lag(hours_value) OVER (PARTITION BY run, component_id ORDER BY recorded_at)
               AS stored_delta
    FROM winning_readings JOIN (SELECT DISTINCT run FROM readings) ON fetched_at <= run
)
SELECT component_id, recorded_at, hours_value, stored_delta, true_delta,
       coalesce(stored_delta <> true_delta, false) AS stale
FROM readings JOIN replayed USING (run, component_id, recorded_at)
