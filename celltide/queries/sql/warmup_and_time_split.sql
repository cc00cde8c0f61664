WITH kept AS ({{on_air_rows}})
SELECT cell_id, row_position, collection_timestamp, dl_prb_utilization_pct,
       CASE WHEN collection_timestamp < '2025-11-02' THEN 'train'
            WHEN collection_timestamp < '2025-11-03' THEN 'validation' ELSE 'test' END AS split_name
FROM ({{lagged_rows}})
WHERE row_position > 672
