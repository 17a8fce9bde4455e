SELECT crew_member_id, vessel_id, first_name, last_name, rank, nationality, contract_start,
       contract_end, seq, fetched_at
FROM crew_records
