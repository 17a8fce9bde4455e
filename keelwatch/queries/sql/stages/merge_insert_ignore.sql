SELECT crew_member_id, period_date, actual::DECIMAL(5, 2) AS rest_hours_actual,
       10::DECIMAL(5, 2) AS rest_hours_required, deficit::DECIMAL(5, 2) AS deficit_hours, severity
FROM violation_records
ANTI JOIN (SELECT * FROM storable_records WHERE entity = 'rest_hours') s
    ON key_id = crew_member_id AND key_rest = period_date::VARCHAR AND storable_from < '2026-05-30'
WHERE accepted AND fetched_at >= '2026-05-30' AND period_date BETWEEN '2026-05-23' AND '2026-05-30'
QUALIFY seq = min(seq) OVER (PARTITION BY crew_member_id, period_date)
