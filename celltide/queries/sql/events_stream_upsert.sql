WITH batches AS ({{typed_feed}})
SELECT * FROM ({{merged_calendar}})
