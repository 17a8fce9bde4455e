SELECT seq, fetched_at, vessel_id, f['crew_member_id'].id AS crew_member_id,
       f['period_date'].date AS period_date, f['rest_hours_actual'].number AS rest_hours_actual
FROM tonights_records
WHERE feed = 'raw_rest_hours'
