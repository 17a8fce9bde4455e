WITH both_paths AS (
    SELECT true AS is_stored, * EXCLUDE (vessel_name, kpi_date) FROM kpi_vessel_daily
    UNION ALL SELECT false, * EXCLUDE (vessel_name, kpi_date) FROM kpi_vessel_direct
)
SELECT vessel_id, measure, (max(amount) FILTER (is_stored))::DECIMAL(20, 2) AS stored_value,
       (max(amount) FILTER (NOT is_stored))::DECIMAL(20, 2) AS direct_value,
       (direct_value - stored_value)::DECIMAL(21, 2) AS difference
FROM (UNPIVOT both_paths ON COLUMNS(* EXCLUDE (is_stored, vessel_id))
      INTO NAME measure VALUE amount)
GROUP BY vessel_id, measure
HAVING stored_value IS DISTINCT FROM direct_value
