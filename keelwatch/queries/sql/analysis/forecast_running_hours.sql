WITH points AS (
    SELECT component_id, recorded_at, hours_value::DOUBLE AS y,
           (epoch_us(recorded_at) - epoch_us(TIMESTAMP '2026-06-29 03:00')) / 864e8 AS x,
           y < lag(y) OVER (PARTITION BY component_id ORDER BY recorded_at) AS fell
    FROM load_running_hours
    WHERE recorded_at <= '2026-05-30 03:00'
), kept AS (
    SELECT * FROM points
    QUALIFY (recorded_at < max(recorded_at) FILTER (fell) OVER (PARTITION BY component_id))
        IS NOT TRUE
)
SELECT component_id, count(*) AS readings, min(recorded_at) AS fitted_from,
       IF(abs(regr_slope(y, x)) < 1e-9, 0, regr_slope(y, x)) AS hours_per_day,
       regr_intercept(y, x) AS forecast_hours
FROM kept
GROUP BY component_id
HAVING count(*) >= 3
