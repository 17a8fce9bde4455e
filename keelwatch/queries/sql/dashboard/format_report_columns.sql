SELECT coalesce(COLUMNS(*), '-')
FROM (
    SELECT 'certificates' AS section, cert_id AS row_id, left(vessel_name, 28) AS vessel_text,
           left(cert_name, 28) AS subject_text, upper(replace(status, '_', ' ')) AS status_text,
           strftime(issued_at, '%d/%m/%Y') AS start_text,
           strftime(expires_at, '%d/%m/%Y') AS end_text, days_until_expiry || 'j' AS days_text
    FROM report_certificates
    UNION ALL
    SELECT 'voyages', voyage_id, left(vessel_name, 28), left(arrival_port, 28), upper(status),
           strftime(departure_date, '%d/%m/%Y %H:%M'),
           coalesce(strftime(arrival_date, '%d/%m/%Y %H:%M'), 'En cours'), duration_days || 'j'
    FROM report_voyages
)
