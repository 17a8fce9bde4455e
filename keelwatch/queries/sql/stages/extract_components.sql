SELECT seq, fetched_at, vessel_id, f['component_id'].id AS component_id, f['name'].text AS name,
       f['code'].text AS code, f['component_type'].text AS component_type,
       f['is_counter'].flag AS is_counter
FROM tonights_records
WHERE feed = 'raw_components'
