WITH RECURSIVE congested AS (SELECT * FROM ({{slot_loads}}) WHERE slot_load >= 80),
links AS (
    SELECT cell_id AS a, neighbor_cell_id AS b FROM cell_neighbors
    UNION SELECT neighbor_cell_id, cell_id FROM cell_neighbors
), reached(slot_start, cell_id, origin) AS (
    SELECT slot_start, cell_id, cell_id FROM congested
    UNION
    SELECT r.slot_start, b, origin
    FROM reached AS r
    JOIN links ON a = r.cell_id
    JOIN congested AS c ON c.cell_id = b AND c.slot_start = r.slot_start
    WHERE origin < b
)
SELECT slot_start, cell_id, slot_load, cluster_id,
       count(*) OVER (PARTITION BY slot_start, cluster_id) AS cluster_size
FROM (SELECT slot_start, cell_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN congested USING (slot_start, cell_id)
