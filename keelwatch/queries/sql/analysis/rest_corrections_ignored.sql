SELECT crew_member_id, period_date, actual::DECIMAL(5, 2) AS stored_hours, severity,
       r.rested AS latest_hours, r.fetched_at AS corrected_at,
       IF(r.rested >= 10, 'withdrawn', 'changed') AS outcome
FROM winning_violations v JOIN rest_records r USING (crew_member_id, period_date)
QUALIFY r.seq = max(r.seq) OVER (PARTITION BY crew_member_id, period_date) AND r.rested <> v.rested
