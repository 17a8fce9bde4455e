SELECT * FROM violation_records
WHERE accepted
QUALIFY seq = min(seq) OVER (PARTITION BY crew_member_id, period_date)
