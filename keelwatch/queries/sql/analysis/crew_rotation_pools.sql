WITH RECURSIVE postings AS (
    SELECT DISTINCT crew_member_id, vessel_id
    FROM crew_records WHERE accepted AND vessel_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.vessel_id AS other, b.vessel_id AS beyond
    FROM postings a JOIN postings b USING (crew_member_id)
), reach(vessel_id, other) AS (
    SELECT vessel_id, vessel_id FROM load_vessels
    UNION SELECT vessel_id, beyond FROM reach JOIN links USING (other)
)
SELECT r.vessel_id, min(other) AS pool_id, count(DISTINCT other) AS pool_vessels,
       count(DISTINCT crew_member_id) AS pool_members
FROM reach r LEFT JOIN postings p ON p.vessel_id = other
GROUP BY ALL
