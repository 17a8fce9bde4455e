WITH ships AS (SELECT vessel_id FROM vessel_records WHERE fetched_at >= '2026-05-30'),
people AS (SELECT crew_member_id FROM crew_records WHERE fetched_at >= '2026-05-30'),
machines AS (
    SELECT component_id FROM load_components
    WHERE vessel_id IN (FROM ships)
      AND component_id IN (SELECT component_id FROM component_records
                           WHERE fetched_at >= '2026-05-30')
), fates(entity, stays, detached) AS (
    SELECT 'vessels', vessel_id IN (FROM ships), false FROM load_vessels
    UNION ALL SELECT 'components', component_id IN (FROM machines), false FROM load_components
    UNION ALL SELECT 'crew_members', crew_member_id IN (FROM people),
        vessel_id IS NOT NULL AND vessel_id NOT IN (FROM ships) FROM load_crew_members
    UNION ALL SELECT 'running_hours', vessel_id IN (FROM ships) AND component_id IN (FROM machines),
        false FROM load_running_hours
    UNION ALL SELECT 'maintenance_jobs', vessel_id IN (FROM ships), false FROM load_maintenance_jobs
    UNION ALL SELECT 'certificates', vessel_id IN (FROM ships), false FROM load_certificates
    UNION ALL SELECT 'rest_hours', crew_member_id IN (FROM people), false FROM load_rest_violations
    UNION ALL SELECT 'voyages', vessel_id IN (FROM ships), false FROM load_voyages
    UNION ALL SELECT 'parts', vessel_id IN (FROM ships), false FROM load_parts
    UNION ALL SELECT 'qhse_reports', vessel_id IN (FROM ships), false FROM load_qhse_reports
)
SELECT entity, count(stays) AS rows_before, count(*) FILTER (NOT stays) AS deleted,
       count(*) FILTER (stays AND detached) AS unassigned, count(*) FILTER (stays) AS rows_after
FROM entity_feeds LEFT JOIN fates USING (entity)
GROUP BY entity
