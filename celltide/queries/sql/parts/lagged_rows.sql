-- The rows of `kept` with their place in their cell's order, their lags and rolling statistics.
SELECT *,
       row_number() OVER cell AS row_position,
       lag(dl_prb_utilization_pct, 1) OVER cell AS prb_lag_1,
       lag(dl_prb_utilization_pct, 4) OVER cell AS prb_lag_4,
       lag(dl_prb_utilization_pct, 8) OVER cell AS prb_lag_8,
       lag(dl_prb_utilization_pct, 96) OVER cell AS prb_lag_96,
       lag(dl_prb_utilization_pct, 672) OVER cell AS prb_lag_672,
       avg(dl_prb_utilization_pct) OVER past_hour AS prb_roll_mean_1hr,
       stddev_samp(dl_prb_utilization_pct) OVER past_hour AS prb_roll_std_1hr,
       avg(dl_prb_utilization_pct) OVER past_day AS prb_roll_mean_24hr,
       stddev_samp(dl_prb_utilization_pct) OVER past_day AS prb_roll_std_24hr
FROM (
    SELECT *, row_number() OVER (ORDER BY
        collection_timestamp, enb_id NULLS FIRST, collection_date NULLS FIRST, market NULLS FIRST,
        technology NULLS FIRST, dl_prb_utilization_pct NULLS FIRST,
        ul_prb_utilization_pct NULLS FIRST, dl_throughput_mbps NULLS FIRST,
        active_ue_count NULLS FIRST, rrc_connected_avg NULLS FIRST, availability_pct NULLS FIRST,
        is_saturated NULLS FIRST, dq_passed NULLS FIRST, load_ts) AS row_key
    FROM kept
)
WINDOW cell AS (PARTITION BY cell_id ORDER BY row_key),
       past_hour AS (PARTITION BY cell_id ORDER BY row_key ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       past_day AS (PARTITION BY cell_id ORDER BY row_key ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
