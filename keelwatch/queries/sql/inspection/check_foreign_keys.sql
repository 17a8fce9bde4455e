SELECT entity, seq, 'vessel_id' AS column_name, vessel_id AS missing_id
FROM (
    SELECT 'components' AS entity, seq, vessel_id FROM component_records
    UNION ALL SELECT 'crew_members', seq, vessel_id FROM crew_records WHERE vessel_id IS NOT NULL
    UNION ALL SELECT 'running_hours', seq, vessel_id FROM reading_records
    UNION ALL SELECT 'maintenance_jobs', seq, vessel_id FROM job_records
    UNION ALL SELECT 'certificates', seq, vessel_id FROM certificate_records
    UNION ALL SELECT 'voyages', seq, vessel_id FROM voyage_records
    UNION ALL SELECT 'parts', seq, vessel_id FROM stock_records
    UNION ALL SELECT 'qhse_reports', seq, vessel_id FROM qhse_records
) ANTI JOIN load_vessels USING (vessel_id)
UNION ALL
SELECT 'running_hours', seq, 'component_id', component_id
FROM reading_records ANTI JOIN load_components USING (component_id)
UNION ALL
SELECT 'rest_hours', seq, 'crew_member_id', crew_member_id
FROM violation_records ANTI JOIN load_crew_members USING (crew_member_id)
