SELECT DISTINCT ON (cell_id, collection_timestamp) cell_id, collection_timestamp,
       count(dl_prb_utilization_pct) OVER past_hour AS samples_1hr,
       avg(dl_prb_utilization_pct) OVER past_hour AS mean_1hr,
       stddev_samp(dl_prb_utilization_pct) OVER past_hour AS std_1hr,
       count(dl_prb_utilization_pct) OVER past_day AS samples_24hr,
       avg(dl_prb_utilization_pct) OVER past_day AS mean_24hr,
       stddev_samp(dl_prb_utilization_pct) OVER past_day AS std_24hr
FROM ({{on_air_rows}})
WINDOW past_hour AS (PARTITION BY cell_id ORDER BY collection_timestamp
           RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       past_day AS (PARTITION BY cell_id ORDER BY collection_timestamp
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
