SELECT crew_member_id, period_date, actual AS rest_hours_actual, 10::DOUBLE AS rest_hours_required,
       deficit AS deficit_hours, severity, vessel_id AS reporting_vessel_id, seq, fetched_at
FROM violation_records
