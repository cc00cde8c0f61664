SELECT l.*, l.cell_id = l.neighbor_cell_id AS is_self,
       a.cell_id IS NOT NULL AND b.cell_id IS NOT NULL AS is_known,
       EXISTS (SELECT 1 FROM cell_neighbors AS back
               WHERE back.cell_id = l.neighbor_cell_id AND back.neighbor_cell_id = l.cell_id)
           AS is_mutual,
       {{distance_km}} AS distance_km
FROM (SELECT cell_id, neighbor_cell_id, count(*) AS copies FROM cell_neighbors
      WHERE cell_id IS NOT NULL AND neighbor_cell_id IS NOT NULL GROUP BY ALL) AS l
LEFT JOIN topology AS a ON a.cell_id = l.cell_id
LEFT JOIN topology AS b ON b.cell_id = l.neighbor_cell_id
