SELECT seq, fetched_at, f['component_id'].id AS component_id, vessel_id,
       f['recorded_at'].time AS recorded_at,
       printf('%.2f', f['hours_value'].number) AS hours_text,
       try_cast(hours_text AS DECIMAL(10, 2)) AS hours_value,
       recorded_at IS NOT NULL AND hours_value IS NOT NULL
           AND vessel_id IN (SELECT vessel_id FROM vessel_records)
           AND component_id IN (SELECT component_id FROM component_records WHERE accepted)
           AS accepted
FROM typed_records
WHERE feed = 'raw_running_hours' AND position IS NULL
  AND f['component_id'].flag AND f['hours_value'].number IS NOT NULL
