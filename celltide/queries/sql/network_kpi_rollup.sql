SELECT collection_date,
       CASE grouping(t.market, cluster, site_id)
           WHEN 0 THEN 'site' WHEN 1 THEN 'cluster' WHEN 3 THEN 'market' ELSE 'network'
       END AS kpi_level,
       t.market, cluster, site_id, count(*) AS samples, count(DISTINCT cell_id) AS cells,
       avg(dl_prb_utilization_pct) AS mean_load, max(dl_prb_utilization_pct) AS peak_load,
       avg(availability_pct) AS mean_availability, count(*) FILTER (is_outage) AS outage_rows,
       count(*) FILTER (is_saturated) AS saturated_rows
FROM pm_history JOIN topology AS t USING (cell_id)
WHERE collection_date IS NOT NULL
GROUP BY collection_date, ROLLUP (t.market, cluster, site_id)
