SELECT seq, fetched_at, vessel_id, f['component_id'].id AS component_id,
       f['recorded_at'].time AS recorded_at, f['hours_value'].number AS hours_value
FROM tonights_records
WHERE feed = 'raw_running_hours'
