WITH pairs AS (
    SELECT r.vessel_id AS reporter, m.vessel_id AS payer
    FROM winning_violations r JOIN load_crew_members m USING (crew_member_id)
    WHERE period_date >= '2026-04-30'
)
SELECT vessel_id, count(*) FILTER (reporter = vessel_id) AS reported,
       count(*) FILTER (payer = vessel_id) AS charged,
       count(*) FILTER (payer <> vessel_id) AS moved_out, count(*) FILTER (payer IS NULL) AS lost,
       count(*) FILTER (reporter <> vessel_id) AS moved_in
FROM (SELECT *, unnest(list_distinct([reporter, payer])) AS vessel_id FROM pairs)
GROUP BY vessel_id
