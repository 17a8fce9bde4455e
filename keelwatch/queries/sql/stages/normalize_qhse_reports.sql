SELECT report_id, vessel_id, report_type, title, due_date, closed_at, status, priority, seq,
       fetched_at
FROM qhse_records
