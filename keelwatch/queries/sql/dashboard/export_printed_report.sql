WITH worded(section, key_id, key_rest, texts) AS (
    SELECT 'maintenance', job_id, '', [vessel_name, job_name, upper(status), due_date::TEXT]
    FROM report_open_jobs
    UNION ALL
    SELECT 'certificates', cert_id, '',
           [vessel_name, cert_name, cert_type, status, expires_at::TEXT, days_until_expiry || 'j']
    FROM report_certificates
    UNION ALL
    SELECT 'rest', crew_member_id, period_date::TEXT,
           [vessel_name, crew_name, rank, period_date::TEXT, rest_hours_actual::DOUBLE::TEXT,
            deficit_hours::DOUBLE::TEXT, severity]
    FROM report_rest_violations
    UNION ALL
    SELECT 'qhse', report_id, '', [vessel_name, title, report_type, priority, status, due_date::TEXT]
    FROM report_open_qhse
    UNION ALL
    SELECT 'stock', part_id, vessel_id,
           [vessel_name, part_name, part_number, quantity::TEXT, min_quantity::TEXT, unit]
    FROM report_low_stock
    UNION ALL
    SELECT 'voyages', voyage_id, '',
           [vessel_name, departure_port, arrival_port, strftime(departure_date, '%d/%m/%y %H:%M'),
            coalesce(strftime(arrival_date, '%d/%m/%y %H:%M'), 'En cours'), duration_days || 'j',
            status]
    FROM report_voyages
    UNION ALL
    SELECT 'contracts', crew_member_id, '',
           [vessel_name, crew_name, rank, nationality, contract_start::TEXT, contract_end::TEXT,
            days_left || 'j']
    FROM report_crew_contracts
)
SELECT section, key_id, key_rest, c[1] AS cell_1, c[2] AS cell_2, c[3] AS cell_3, c[4] AS cell_4,
       c[5] AS cell_5, c[6] AS cell_6, c[7] AS cell_7
FROM (SELECT *, [coalesce(translate(left(t, 28), '–—', '--'), '-') FOR t IN texts] AS c FROM worded)
