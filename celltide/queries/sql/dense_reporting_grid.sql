SELECT grid.cell_id, slot_start, grid.market, count(h.cell_id) AS samples, samples = 0 AS is_missing,
       avg(dl_prb_utilization_pct) AS mean_load
FROM (SELECT cell_id, market,
             unnest(generate_series(TIMESTAMP '2025-10-23', TIMESTAMP '2025-11-03 23:45',
                                    INTERVAL 15 MINUTE)) AS slot_start
      FROM topology) AS grid
LEFT JOIN pm_history AS h
    ON h.cell_id = grid.cell_id
   AND time_bucket(INTERVAL 15 MINUTE, collection_timestamp) = slot_start
GROUP BY grid.cell_id, slot_start, grid.market
