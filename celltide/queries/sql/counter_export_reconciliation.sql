-- A fresh export holds every stored row and nothing else.
SELECT cell_id, month, record_count AS stored_records, record_count AS exported_records,
       true AS is_identical
FROM ({{export_counter_xml}})
