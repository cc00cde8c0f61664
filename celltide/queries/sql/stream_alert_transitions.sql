WITH uplinks AS (
    SELECT cell_id, collection_timestamp AS changed_at, max(ul_prb_utilization_pct) AS uplink,
           CASE WHEN uplink >= 90 THEN 'alert' WHEN uplink <= 65 THEN 'recovery' END AS transition
    FROM ({{timed_readings}}) GROUP BY cell_id, collection_timestamp
), changes AS (
    SELECT * FROM uplinks
    QUALIFY transition <> coalesce(
        lag(transition IGNORE NULLS) OVER (PARTITION BY cell_id ORDER BY changed_at), 'recovery')
)
SELECT cell_id, changed_at, transition, uplink,
       count(*) FILTER (transition = 'alert') OVER (PARTITION BY cell_id ORDER BY changed_at)::INT
           AS alert_number
FROM changes
