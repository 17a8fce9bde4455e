SELECT voyage_id, first(vessel_id) OVER w AS vessel_id, departure_port, arrival_port,
       departure_date, arrival_date, duration_days::DECIMAL(6, 1) AS duration_days, voyage_type
FROM voyage_records
WHERE accepted
WINDOW w AS (PARTITION BY voyage_id ORDER BY seq)
QUALIFY lead(seq) OVER w IS NULL
