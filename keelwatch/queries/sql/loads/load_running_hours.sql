SELECT component_id, vessel_id, recorded_at, hours_value,
       try_cast(hours_value - lag(hours_value) OVER (PARTITION BY component_id ORDER BY recorded_at)
                AS DECIMAL(8, 2)) AS delta_hours
FROM winning_readings
