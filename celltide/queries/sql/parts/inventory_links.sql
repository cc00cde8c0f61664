-- Links between inventory cells, in both directions.
SELECT a, b
FROM (SELECT cell_id AS a, neighbor_cell_id AS b FROM cell_neighbors
      UNION SELECT neighbor_cell_id, cell_id FROM cell_neighbors)
WHERE a IN (SELECT cell_id FROM topology) AND b IN (SELECT cell_id FROM topology)
