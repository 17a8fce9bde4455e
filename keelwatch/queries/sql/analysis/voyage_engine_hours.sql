SELECT voyage_id, v.vessel_id, duration_days, count(component_id) AS readings,
       count(DISTINCT component_id) AS components,
       coalesce(sum(delta_hours), 0)::DECIMAL(20, 2) AS hours_run
FROM load_voyages v
LEFT JOIN load_running_hours r
       ON r.vessel_id = v.vessel_id AND recorded_at > departure_date
      AND recorded_at <= coalesce(arrival_date, '2026-05-30 03:00')
GROUP BY ALL
