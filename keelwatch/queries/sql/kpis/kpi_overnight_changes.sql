WITH figures AS (
    UNPIVOT (SELECT * FROM scheduled_snapshots WHERE schedule = 'overnight')
    ON COLUMNS(* EXCLUDE (schedule, vessel_id, vessel_name, kpi_date))
    INTO NAME measure VALUE figure
)
SELECT vessel_id, measure,
       sum(IF(kpi_date = '2026-05-30', figure, -figure))::DECIMAL(20, 2) AS change
FROM figures
GROUP BY ALL
HAVING change <> 0
