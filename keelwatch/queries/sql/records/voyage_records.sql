SELECT seq, fetched_at, f['voyage_id'].id AS voyage_id, vessel_id,
       f['departure_port'].text AS departure_port, f['arrival_port'].text AS arrival_port,
       f['departure_date'].time AS departure_date, f['arrival_date'].time AS arrival_date,
       printf('%.1f', (epoch_us(arrival_date) - epoch_us(departure_date)) / 1e6 / 86400)
           ::DECIMAL(12, 1) AS duration_days,
       coalesce(f['voyage_type'].text, 'sea') AS voyage_type,
       coalesce(abs(duration_days) < 100000, true)
           AND vessel_id IN (SELECT vessel_id FROM vessel_records) AS accepted
FROM typed_records
WHERE feed = 'raw_voyages' AND f['voyage_id'].flag
