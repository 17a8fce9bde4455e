WITH RECURSIVE links AS (
    SELECT DISTINCT a.vessel_id AS other, b.vessel_id AS beyond
    FROM vessel_records a JOIN vessel_records b USING (imo_number)
    WHERE imo_number <> ''
), reach(vessel_id, other) AS (
    SELECT vessel_id, vessel_id FROM load_vessels
    UNION SELECT vessel_id, beyond FROM reach JOIN links USING (other)
)
SELECT vessel_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY vessel_id
