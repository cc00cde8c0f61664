WITH RECURSIVE links AS ({{inventory_links}}), reached(cell_id, origin) AS (
    SELECT cell_id, cell_id FROM topology
    UNION
    SELECT b, origin FROM reached JOIN links ON a = cell_id WHERE origin < b
)
SELECT cell_id, island_id, count(*) OVER island AS island_cells,
       count(DISTINCT market) OVER island AS island_markets
FROM (SELECT cell_id, min(origin) AS island_id FROM reached GROUP BY ALL)
JOIN topology USING (cell_id)
WINDOW island AS (PARTITION BY island_id)
