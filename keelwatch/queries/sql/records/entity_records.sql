-- The transformed records of all entities: their key, and the values that an update may change.
SELECT 'vessels' AS entity, seq, fetched_at, vessel_id, true AS accepted, vessel_id AS key_id,
       '' AS key_rest, json_array(name, imo_number, flag) AS changeable
FROM vessel_records
UNION ALL
SELECT 'components', seq, fetched_at, vessel_id, accepted, component_id, '',
       json_array(vessel_id, name, code, component_type, is_counter)
FROM component_records
UNION ALL
SELECT 'crew_members', seq, fetched_at, vessel_id, accepted, crew_member_id, '',
       json_array(vessel_id, rank, nationality, contract_start, contract_end)
FROM crew_records
UNION ALL
SELECT 'running_hours', seq, fetched_at, vessel_id, accepted, component_id,
       strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f'), '[]'
FROM reading_records
UNION ALL
SELECT 'maintenance_jobs', seq, fetched_at, vessel_id, accepted, job_id, '',
       json_array(status, due_date, closed_at, maintenance_type, hours_at_due)
FROM job_records
UNION ALL
SELECT 'certificates', seq, fetched_at, vessel_id, accepted, cert_id, '',
       json_array(cert_type, cert_name, issued_at, expires_at, status)
FROM certificate_records
UNION ALL
SELECT 'rest_hours', seq, fetched_at, NULL, accepted, crew_member_id, period_date::VARCHAR, '[]'
FROM violation_records
UNION ALL
SELECT 'voyages', seq, fetched_at, vessel_id, accepted, voyage_id, '',
       json_array(departure_port, arrival_port, departure_date, arrival_date, voyage_type)
FROM voyage_records
UNION ALL
SELECT 'parts', seq, fetched_at, vessel_id, accepted, part_id, vessel_id,
       json_array(part_name, part_number, try_cast(quantity AS INT), try_cast(min_quantity AS INT),
                  unit)
FROM stock_records
UNION ALL
SELECT 'qhse_reports', seq, fetched_at, vessel_id, accepted, report_id, '',
       json_array(title, due_date, closed_at, status, priority)
FROM qhse_records
