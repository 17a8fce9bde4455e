WITH machines AS (
    SELECT component_id, arg_max_null(name, seq) AS component_name
    FROM component_records
    WHERE fetched_at::DATE = '2026-05-30'
    GROUP BY component_id
), readings AS (
    SELECT seq, component_id, vessel_id, recorded_at,
           try_cast(hours_text AS DECIMAL(18, 2)) AS hours_value
    FROM reading_records
    WHERE abs(hours_text::DOUBLE) < 1e15
)
SELECT seq, component_id, vessel_id, vessel_name, component_name, recorded_at, hours_value,
       CASE WHEN recorded_at IS NOT NULL THEN hours_value - lag(hours_value) OVER (
           PARTITION BY component_id, recorded_at IS NULL ORDER BY recorded_at, seq)
       END AS delta_hours
FROM readings LEFT JOIN listed_vessels USING (vessel_id) LEFT JOIN machines USING (component_id)
