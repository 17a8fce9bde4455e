SELECT report_id, first(vessel_id) OVER w AS vessel_id, first(report_type) OVER w AS report_type,
       title, due_date, closed_at, status, priority
FROM qhse_records
WHERE accepted
WINDOW w AS (PARTITION BY report_id ORDER BY seq)
QUALIFY lead(seq) OVER w IS NULL
