-- One row per record; f maps each field's name to its readings.
SELECT feed, seq, position, page_no, fetched_at, vessel_id, job_feed, crew_member_id,
       map_from_entries(list((field, struct_pack(text, id, flag, number, date, time)))) AS f
FROM field_values
GROUP BY ALL
