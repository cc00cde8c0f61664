WITH measured AS (SELECT * FROM pm_history), windows AS (
    SELECT cell_id, market, window_start, dl_prb_util_mean, dl_prb_util_max, active_ue_count_max
    FROM ({{kpi_windows}})
)
SELECT 'busiest' AS list_name,
       row_number() OVER (
           ORDER BY dl_prb_util_mean DESC NULLS LAST, window_start DESC, cell_id, market
       )::INT AS list_rank, *
FROM windows QUALIFY list_rank <= 10
UNION ALL
SELECT 'latest', row_number() OVER (ORDER BY window_start DESC, cell_id, market)::INT AS list_rank, *
FROM windows QUALIFY list_rank <= 10
