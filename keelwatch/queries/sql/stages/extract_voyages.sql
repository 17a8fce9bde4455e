SELECT seq, fetched_at, vessel_id, f['voyage_id'].id AS voyage_id,
       f['departure_port'].text AS departure_port, f['arrival_port'].text AS arrival_port,
       f['departure_date'].time AS departure_date, f['arrival_date'].time AS arrival_date,
       f['voyage_type'].text AS voyage_type
FROM tonights_records
WHERE feed = 'raw_voyages'
