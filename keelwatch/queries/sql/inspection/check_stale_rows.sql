WITH expected(entity, key_id, key_rest, vessel_id) AS (
    SELECT 'certificates', cert_id, '', vessel_id FROM load_certificates
    UNION ALL SELECT 'parts', part_id, vessel_id, vessel_id FROM load_parts
    UNION ALL SELECT 'maintenance_jobs', job_id, '', vessel_id FROM load_maintenance_jobs
        WHERE status <> 'done'
    UNION ALL SELECT 'voyages', voyage_id, '', vessel_id FROM load_voyages
        WHERE arrival_date IS NULL AND coalesce(departure_date < '2026-05-31', true)
    UNION ALL SELECT 'qhse_reports', report_id, '', vessel_id FROM load_qhse_reports
        WHERE status <> 'closed' AND coalesce(due_date <= '2026-06-29', true)
), sightings AS (
    SELECT entity, key_id, key_rest, max(fetched_at) AS last_seen FROM entity_records GROUP BY ALL
)
SELECT entity, key_id AS record_id, vessel_id, last_seen,
       (DATE '2026-05-30' - last_seen::DATE)::INT AS days_unseen,
       EXISTS (FROM landed_records r
               WHERE r.feed = f.feed AND r.vessel_id = e.vessel_id AND fetched_at >= '2026-05-30')
           AS vessel_answered
FROM expected e JOIN sightings USING (entity, key_id, key_rest) JOIN entity_feeds f USING (entity)
WHERE last_seen < '2026-05-30'
