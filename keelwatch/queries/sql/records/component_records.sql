SELECT seq, fetched_at, f['component_id'].id AS component_id, vessel_id, f['name'].text AS name,
       f['code'].text AS code, f['component_type'].text AS component_type,
       f['is_counter'].flag AS is_counter,
       vessel_id IN (SELECT vessel_id FROM vessel_records) AS accepted
FROM typed_records
WHERE feed = 'raw_components' AND f['component_id'].flag
