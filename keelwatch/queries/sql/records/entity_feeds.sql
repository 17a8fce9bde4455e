SELECT entity, feed, (SELECT count(*) FROM landed_records r WHERE r.feed = e.feed) AS raw_records
FROM (VALUES
    ('vessels', 'raw_vessels'), ('components', 'raw_components'), ('crew_members', 'raw_crew'),
    ('running_hours', 'raw_running_hours'), ('maintenance_jobs', 'raw_jobs'),
    ('certificates', 'raw_certificates'), ('rest_hours', 'raw_rest_hours'),
    ('voyages', 'raw_voyages'), ('parts', 'raw_stock'), ('qhse_reports', 'raw_qhse')
) AS e(entity, feed)
