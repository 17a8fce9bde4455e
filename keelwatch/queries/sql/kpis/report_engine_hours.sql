SELECT vessel_id, name AS vessel_name,
       (SELECT coalesce(sum(hours_value), 0) FROM latest_reading_per_component
        WHERE vessel_id = v.vessel_id)::DECIMAL(20, 2) AS engine_hours_total,
       (SELECT coalesce(sum(delta_hours), 0) FROM load_running_hours
        WHERE vessel_id = v.vessel_id AND recorded_at >= '2026-05-23 03:00')::DECIMAL(20, 2)
           AS engine_hours_last_7d
FROM load_vessels v
