SELECT r.*, first_name || ' ' || last_name AS crew_name, rank, name AS vessel_name
FROM load_rest_violations r
JOIN load_crew_members USING (crew_member_id)
JOIN load_vessels USING (vessel_id)
WHERE period_date >= '2026-04-30'
