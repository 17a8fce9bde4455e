SELECT voyage_id, vessel_id, departure_port, arrival_port, departure_date, arrival_date,
       duration_days::DOUBLE AS duration_days, voyage_type, seq, fetched_at
FROM voyage_records
