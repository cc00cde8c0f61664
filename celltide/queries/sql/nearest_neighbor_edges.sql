SELECT cell_id,
       row_number() OVER (PARTITION BY cell_id ORDER BY distance_km, neighbor_cell_id)::INT
           AS neighbor_rank,
       neighbor_cell_id, distance_km
FROM (SELECT a.cell_id, b.cell_id AS neighbor_cell_id, {{distance_km}} AS distance_km
      FROM topology AS a JOIN topology AS b ON a.cell_id <> b.cell_id)
WHERE distance_km IS NOT NULL
QUALIFY neighbor_rank <= 6
