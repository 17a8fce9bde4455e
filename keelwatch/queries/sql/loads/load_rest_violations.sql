SELECT crew_member_id, period_date, actual::DECIMAL(5, 2) AS rest_hours_actual,
       10::DECIMAL(5, 2) AS rest_hours_required, deficit::DECIMAL(5, 2) AS deficit_hours, severity
FROM winning_violations
