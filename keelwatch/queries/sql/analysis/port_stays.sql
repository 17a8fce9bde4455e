SELECT voyage_id, vessel_id, arrival_port AS port, arrival_date AS arrived_at,
       lead(voyage_id) OVER w AS next_voyage_id,
       (epoch_us(lead(departure_date) OVER w) - epoch_us(arrival_date)) / 1e6 / 3600 AS stay_hours,
       CASE WHEN stay_hours < 0 THEN 'overlap'
            WHEN nullif(lower(trim(arrival_port, ' ')), '')
                 <> nullif(lower(trim(lead(departure_port) OVER w, ' ')), '') THEN 'missing_leg'
       END AS finding
FROM load_voyages
WHERE departure_date IS NOT NULL
WINDOW w AS (PARTITION BY vessel_id ORDER BY departure_date, voyage_id)
QUALIFY stay_hours IS NOT NULL
