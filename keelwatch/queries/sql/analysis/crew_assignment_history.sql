WITH marked AS (
    SELECT *, json_array(vessel_id, rank) IS DISTINCT FROM lag(json_array(vessel_id, rank)) OVER (
                  PARTITION BY crew_member_id ORDER BY seq) AS opens
    FROM crew_records
    WHERE accepted
), spells AS (
    SELECT crew_member_id, spell_no, vessel_id, rank, arg_min(fetched_at, seq) AS valid_from,
           count(*) AS records
    FROM (SELECT *, (count_if(opens) OVER (PARTITION BY crew_member_id ORDER BY seq))::INT
                        AS spell_no
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (records),
       lead(valid_from) OVER (PARTITION BY crew_member_id ORDER BY spell_no) AS valid_to, records
FROM spells
