SELECT seq, fetched_at, vessel_id, f['crew_member_id'].id AS crew_member_id,
       f['period_date'].date AS period_date, f['rest_hours_actual'].number AS rested
FROM typed_records
WHERE feed = 'raw_rest_hours' AND f['crew_member_id'].flag AND rested IS NOT NULL
