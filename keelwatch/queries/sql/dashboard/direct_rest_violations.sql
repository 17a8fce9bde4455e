WITH members AS (
    SELECT crew_member_id, concat(first_name, ' ', last_name) AS crew_name, rank, vessel_id
    FROM crew_records
    WHERE fetched_at::DATE = '2026-05-30'
    QUALIFY seq = max(seq) OVER (PARTITION BY crew_member_id)
)
SELECT seq, crew_member_id, period_date, actual AS rest_hours_actual, deficit AS deficit_hours,
       severity, crew_name, rank, m.vessel_id, vessel_name
FROM violation_records
LEFT JOIN members m USING (crew_member_id)
LEFT JOIN listed_vessels v ON v.vessel_id = m.vessel_id
WHERE period_date >= '2026-04-30'
