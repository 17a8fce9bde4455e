SELECT crew_member_id, vessel_id, first(first_name) OVER w AS first_name,
       first(last_name) OVER w AS last_name, rank, nationality, contract_start, contract_end
FROM crew_records
WHERE accepted
WINDOW w AS (PARTITION BY crew_member_id ORDER BY seq)
QUALIFY lead(seq) OVER w IS NULL
