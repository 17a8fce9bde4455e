SELECT seq, position, fetched_at, feed, vessel_id, page_no,
       row_number() OVER (PARTITION BY fetched_at, feed, vessel_id ORDER BY page_no, seq, position)
           AS record_no,
       CASE WHEN json_type(doc) = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(json_keys(doc)), ','), '') END AS field_names,
       doc::VARCHAR AS payload
FROM response_records
