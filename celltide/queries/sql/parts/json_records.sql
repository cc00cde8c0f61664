-- The typed records of the JSON messages.
WITH fields AS (
    SELECT message_id, arrived_at,
           list_transform(
               json_extract(record, ['cell_id', 'enb_id', 'collection_date',
                                     'collection_timestamp', 'market', 'technology']),
               lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END) AS texts,
           list_transform(
               json_extract(record, ['dl_prb_utilization_pct', 'ul_prb_utilization_pct',
                                     'dl_throughput_mbps', 'active_ue_count',
                                     'rrc_connected_avg', 'availability_pct'])
                   .list_transform(lambda v: v::VARCHAR),
               lambda token: {{typed_token}}) AS numbers,
           list_transform(
               json_extract(record, ['is_outage', 'is_saturated', 'dq_passed']),
               lambda v: CASE v::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END) AS flags
    FROM ({{json_payloads}})
    WHERE record IS NOT NULL
)
SELECT message_id, arrived_at,
       texts[1] AS cell_id,
       texts[2] AS enb_id,
       CASE WHEN regexp_full_match(texts[3], '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(texts[3] AS DATE) END AS collection_date,
       list_transform(texts, lambda token: {{typed_token}})[4].time AS collection_timestamp,
       texts[5] AS market,
       texts[6] AS technology,
       numbers[1].number::FLOAT AS dl_prb_utilization_pct,
       numbers[2].number::FLOAT AS ul_prb_utilization_pct,
       numbers[3].number::FLOAT AS dl_throughput_mbps,
       numbers[4].whole AS active_ue_count,
       numbers[5].number::FLOAT AS rrc_connected_avg,
       numbers[6].number::FLOAT AS availability_pct,
       flags[1] AS is_outage,
       flags[2] AS is_saturated,
       flags[3] AS dq_passed
FROM fields
