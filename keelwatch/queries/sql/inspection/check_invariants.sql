-- The other entities' invariants hold by the way their records are made.
SELECT 'rest_hours' AS entity, seq, crew_member_id AS record_id
FROM violation_records WHERE deficit <= 0
UNION ALL
SELECT 'voyages', seq, voyage_id FROM voyage_records WHERE duration_days < 0
