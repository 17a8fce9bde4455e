WITH marked AS (
    SELECT *, period_date - 1 IS DISTINCT FROM lag(period_date) OVER (
                  PARTITION BY crew_member_id ORDER BY period_date) AS opens
    FROM load_rest_violations
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY crew_member_id ORDER BY period_date) AS streak
    FROM marked
)
SELECT crew_member_id, min(period_date) AS first_date, max(period_date) AS last_date,
       count(*)::INT AS days, sum(deficit_hours)::DECIMAL(15, 2) AS total_deficit,
       min(severity) AS worst_severity -- The worse a grade, the earlier its name sorts.
FROM numbered
GROUP BY crew_member_id, streak
HAVING count(*) > 1
