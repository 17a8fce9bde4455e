SELECT fetched_at,
       [v ->> '$' FOR v IN json_extract(doc, ['$.vesselId', '$.id', '$.VesselId'])
        IF v::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')][1] AS vessel_id
FROM (SELECT fetched_at, doc FROM landed_records WHERE feed = 'raw_vessels')
WHERE vessel_id IS NOT NULL
