WITH loads AS ({{slot_loads}})
SELECT own.cell_id, own.slot_start, own.slot_load,
       count(other.slot_load) AS reporting_neighbors,
       count(*) FILTER (other.slot_load < 80) AS free_neighbors,
       first(other.cell_id ORDER BY other.slot_load, other.cell_id) FILTER (other.slot_load < 80)
           AS best_neighbor,
       min(other.slot_load) FILTER (other.slot_load < 80) AS best_neighbor_load
FROM loads AS own
LEFT JOIN (SELECT DISTINCT * FROM cell_neighbors WHERE cell_id <> neighbor_cell_id) AS links
    ON links.cell_id = own.cell_id
LEFT JOIN loads AS other ON other.cell_id = neighbor_cell_id AND other.slot_start = own.slot_start
WHERE own.slot_load >= 80
GROUP BY ALL
