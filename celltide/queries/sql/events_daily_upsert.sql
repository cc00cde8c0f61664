WITH batches AS (SELECT * FROM ({{typed_feed}}) WHERE feed_date = '2025-11-02')
SELECT * FROM ({{merged_calendar}})
