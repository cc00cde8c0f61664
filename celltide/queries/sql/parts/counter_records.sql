-- One row per complete measValue element, with the first quality rule that it breaks.
WITH elements AS (
    SELECT file_path,
           unnest(regexp_extract_all(file_text, '(?s)<measValue[\s>].*?</measValue>')) AS xml
    FROM counter_files
), texts AS (
    SELECT file_path,
           regexp_extract_all(xml, 'measObjLdn="([^"]*)"', 1)[1] AS object_name,
           regexp_extract(xml, '<suspectFlag>([^<]*)<', 1) AS token,
           string_split(regexp_extract(xml, '<measResults>([^<]*)<', 1), ' ') AS counters
    FROM elements
), tokens AS (
    SELECT file_path, object_name, ({{typed_token}}).time AS collection_timestamp,
           list_transform(counters, lambda token: {{typed_token}}) AS c
    FROM texts
)
SELECT file_path,
       replace(regexp_extract(object_name, 'CellID=(.*)', 1), '&amp;', '&') AS cell_id,
       collection_timestamp,
       c[1].number::FLOAT AS dl_prb_utilization_pct,
       c[2].number::FLOAT AS ul_prb_utilization_pct,
       c[3].number::FLOAT AS dl_throughput_mbps,
       c[4].whole AS active_ue_count,
       c[5].number::FLOAT AS rrc_connected_avg,
       c[6].whole AS volte_sessions_active,
       c[7].number::FLOAT AS handover_success_rate,
       c[8].number::FLOAT AS cqi_mean,
       c[9].number::FLOAT AS sinr_mean_db,
       c[10].number::FLOAT AS availability_pct,
       printf('ENB%05d', TRY_CAST(regexp_extract(cell_id, '\d+') AS BIGINT) // 3) AS enb_id,
       CASE WHEN cell_id IS NULL THEN 'null_cell'
            WHEN NOT regexp_full_match(cell_id, 'CELL\d+') THEN 'bad_cell'
            WHEN dl_prb_utilization_pct NOT BETWEEN 0 AND 100 THEN 'load_range'
            WHEN availability_pct NOT BETWEEN 0 AND 100 THEN 'availability_range'
            WHEN dl_prb_utilization_pct IS NULL OR availability_pct IS NULL THEN 'missing_metric'
            ELSE 'clean' END AS outcome
FROM tokens
