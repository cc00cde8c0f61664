SELECT market, collection_date, rule_set, count(*) AS total_rows,
       count(*) FILTER (outage) AS outage_rows, count(*) FILTER (saturated) AS saturated_rows,
       count(*) FILTER (outage IS NULL OR saturated IS NULL) AS undecided_rows,
       count(*) FILTER (outage <> is_outage OR saturated <> is_saturated) AS overturned_rows
FROM (
    SELECT *, unnest(['schema', 'batch', 'stream']) AS rule_set,
           unnest([a = 0, a < 100, coalesce(a < 95, false)]) AS outage,
           unnest([l = 100, l >= 80, coalesce(l > 85, false)]) AS saturated
    FROM (SELECT *, availability_pct AS a, dl_prb_utilization_pct AS l FROM pm_history)
)
GROUP BY ALL
