SELECT vessel_id, entity, record_id, event_at::TIMESTAMP AS event_at, label, status,
       amount::DECIMAL(12, 2) AS amount
FROM (
    SELECT vessel_id, 'running_hours' AS entity, component_id AS record_id, recorded_at AS event_at,
           NULL::VARCHAR AS label, NULL::VARCHAR AS status, hours_value AS amount
        FROM load_running_hours
    UNION ALL SELECT vessel_id, 'vessels', vessel_id, NULL, name, NULL, NULL FROM load_vessels
    UNION ALL SELECT vessel_id, 'components', component_id, NULL, name, NULL, NULL
        FROM load_components
    UNION ALL SELECT vessel_id, 'crew_members', crew_member_id, contract_end, last_name, NULL, NULL
        FROM load_crew_members
    UNION ALL SELECT vessel_id, 'maintenance_jobs', job_id, due_date, job_name, status, NULL
        FROM load_maintenance_jobs
    UNION ALL SELECT vessel_id, 'certificates', cert_id, expires_at, cert_name, status, NULL
        FROM load_certificates
    UNION ALL SELECT vessel_id, 'rest_hours', crew_member_id, period_date, NULL, severity,
        deficit_hours FROM load_rest_violations JOIN load_crew_members USING (crew_member_id)
    UNION ALL SELECT vessel_id, 'voyages', voyage_id, departure_date, arrival_port, NULL,
        duration_days FROM load_voyages
    UNION ALL SELECT vessel_id, 'parts', part_id, NULL, part_name, NULL, quantity FROM load_parts
    UNION ALL SELECT vessel_id, 'qhse_reports', report_id, due_date, title, status, NULL
        FROM load_qhse_reports
)
WHERE vessel_id IN (SELECT vessel_id FROM kpi_top_k)
