WITH loads AS ({{slot_loads}})
SELECT links.cell_id, neighbor_cell_id, count(other.slot_load) AS points,
       nullif(corr(own.slot_load, other.slot_load), 'NaN') AS correlation
FROM (SELECT DISTINCT * FROM cell_neighbors WHERE cell_id <> neighbor_cell_id) AS links
LEFT JOIN loads AS own ON own.cell_id = links.cell_id
LEFT JOIN loads AS other
    ON other.cell_id = neighbor_cell_id AND other.slot_start = own.slot_start - INTERVAL 15 MINUTE
GROUP BY ALL
