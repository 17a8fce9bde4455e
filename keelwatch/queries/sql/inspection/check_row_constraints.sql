SELECT 'running_hours' AS entity, seq, 'recorded_at' AS column_name, 'not_null' AS rule,
       component_id AS record_id
    FROM reading_records WHERE recorded_at IS NULL
UNION ALL SELECT 'running_hours', seq, 'hours_value', 'out_of_range', component_id
    FROM reading_records WHERE hours_value IS NULL
UNION ALL SELECT 'maintenance_jobs', seq, 'hours_at_due', 'out_of_range', job_id
    FROM job_records WHERE target IS NOT NULL AND hours_at_due IS NULL
UNION ALL SELECT 'rest_hours', seq, 'period_date', 'not_null', crew_member_id
    FROM violation_records WHERE period_date IS NULL
UNION ALL SELECT 'rest_hours', seq, 'rest_hours_actual', 'out_of_range', crew_member_id
    FROM violation_records WHERE abs(actual) >= 1000
UNION ALL SELECT 'rest_hours', seq, 'deficit_hours', 'out_of_range', crew_member_id
    FROM violation_records WHERE deficit >= 1000
UNION ALL SELECT 'voyages', seq, 'duration_days', 'out_of_range', voyage_id
    FROM voyage_records WHERE abs(duration_days) >= 100000
UNION ALL SELECT 'parts', seq, 'quantity', 'out_of_range', part_id
    FROM stock_records WHERE quantity NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'parts', seq, 'min_quantity', 'out_of_range', part_id
    FROM stock_records WHERE min_quantity NOT BETWEEN -2147483648 AND 2147483647
