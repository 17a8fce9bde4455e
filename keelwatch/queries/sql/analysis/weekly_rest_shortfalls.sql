WITH reported AS (
    SELECT crew_member_id, period_date, arg_max(rested, seq) AS latest
    FROM rest_records
    GROUP BY ALL
    HAVING latest BETWEEN 0 AND 24
)
SELECT w.crew_member_id, w.period_date AS week_ending,
       sum(printf('%.2f', d.latest)::DECIMAL(5, 2))::DECIMAL(15, 2) AS rest_hours,
       count(*) FILTER (d.latest < 10) AS short_days
FROM reported w
JOIN reported d
  ON d.crew_member_id = w.crew_member_id AND w.period_date - d.period_date BETWEEN 0 AND 6
GROUP BY ALL
HAVING count(*) = 7 AND rest_hours < 77
