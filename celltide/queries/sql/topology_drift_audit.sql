SELECT cell_id, attribute, stored_value, topology_value, count(*) AS row_count,
       min(collection_timestamp) AS first_seen, max(collection_timestamp) AS last_seen
FROM (
    SELECT cell_id, collection_timestamp,
           unnest(['enb_id', 'market', 'technology']) AS attribute,
           unnest([h.enb_id, h.market, h.technology]) AS stored_value,
           unnest([t.enb_id, t.market, t.carrier_technology]) AS topology_value
    FROM pm_history AS h JOIN topology AS t USING (cell_id)
)
WHERE stored_value IS DISTINCT FROM topology_value
GROUP BY ALL
