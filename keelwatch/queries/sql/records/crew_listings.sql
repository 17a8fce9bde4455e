WITH answers AS (
    SELECT crew_member_id, fetched_at, f
    FROM typed_records
    WHERE feed = 'raw_contracts'
    QUALIFY seq = max(seq) OVER (PARTITION BY crew_member_id, fetched_at)
)
SELECT m.seq, m.fetched_at, m.f['crew_member_id'].id AS crew_member_id,
       m.f['vessel_id'].id AS vessel_id, m.f['first_name'].text AS first_name,
       m.f['last_name'].text AS last_name, m.f['rank'].text AS rank,
       m.f['nationality'].text AS nationality,
       IF(a.f['contract_start'].text IS NULL, m.f['contract_start'].date,
          a.f['contract_start'].date) AS contract_start,
       IF(a.f['contract_end'].text IS NULL, m.f['contract_end'].date,
          a.f['contract_end'].date) AS contract_end,
       NOT m.f['vessel_id'].flag
           OR m.f['vessel_id'].id IN (SELECT vessel_id FROM vessel_records) AS accepted
FROM typed_records m
LEFT JOIN answers a ON a.crew_member_id = m.f['crew_member_id'].id AND a.fetched_at = m.fetched_at
WHERE m.feed = 'raw_crew'
