SELECT component_id, recorded_at, vessel_id, hours_value, lag(recorded_at) OVER w AS previous_at,
       hours_value - lag(hours_value) OVER w AS change_hours,
       IF(change_hours < 0, 'decrease', 'too_fast') AS kind
FROM load_running_hours
WINDOW w AS (PARTITION BY component_id ORDER BY recorded_at)
QUALIFY change_hours < 0
     OR (change_hours * 100 - 100)::BIGINT * 36000000
        > epoch_us(recorded_at) - epoch_us(previous_at)
