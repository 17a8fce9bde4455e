SELECT *, (deadline - DATE '2026-05-30')::INT AS days_left,
       row_number() OVER (PARTITION BY vessel_id ORDER BY deadline NULLS LAST, kind, item_id)
           AS urgency
FROM (
    SELECT 'job' AS kind, job_id AS item_id, vessel_id, job_name AS title, due_date AS deadline
        FROM report_open_jobs
    UNION ALL SELECT 'qhse', report_id, vessel_id, title, due_date FROM report_open_qhse
    UNION ALL SELECT 'certificate', cert_id, vessel_id, cert_name, expires_at
        FROM report_certificates WHERE status <> 'valid'
    UNION ALL SELECT 'contract', crew_member_id, vessel_id, crew_name, contract_end
        FROM report_crew_contracts WHERE vessel_id IS NOT NULL AND days_left <= 30
)
