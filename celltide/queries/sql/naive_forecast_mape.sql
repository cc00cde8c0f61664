WITH kept AS ({{on_air_rows}})
SELECT market, lag_rows, count(*) AS scored_rows,
       100 * avg(abs(actual - forecast) / abs(actual)) AS mape, avg(abs(actual - forecast)) AS mae
FROM (SELECT market, dl_prb_utilization_pct::DOUBLE AS actual,
             unnest([1, 4, 8, 96, 672]) AS lag_rows,
             unnest([prb_lag_1, prb_lag_4, prb_lag_8, prb_lag_96, prb_lag_672]) AS forecast
      FROM ({{lagged_rows}}))
WHERE actual <> 0 AND forecast IS NOT NULL
GROUP BY ALL
