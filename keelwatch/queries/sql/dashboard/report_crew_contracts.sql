SELECT m.*, name AS vessel_name, first_name || ' ' || last_name AS crew_name,
       (contract_end - DATE '2026-05-30')::INT AS days_left,
       CASE WHEN days_left < 0 THEN 'expired' WHEN days_left <= 30 THEN 'within_30d'
            WHEN days_left <= 60 THEN 'within_60d' ELSE 'ok' END AS expiry_band
FROM load_crew_members m LEFT JOIN load_vessels USING (vessel_id)
WHERE contract_end IS NOT NULL
