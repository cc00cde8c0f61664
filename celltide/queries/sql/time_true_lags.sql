WITH loads AS ({{slot_loads}}), wanted AS (
    SELECT *, unnest([15, 60, 120, 1440, 10080]) AS minutes FROM loads
)
SELECT w.cell_id, w.slot_start, w.slot_load,
       max(earlier.slot_load) FILTER (minutes = 15) AS lag_15m,
       max(earlier.slot_load) FILTER (minutes = 60) AS lag_1h,
       max(earlier.slot_load) FILTER (minutes = 120) AS lag_2h,
       max(earlier.slot_load) FILTER (minutes = 1440) AS lag_24h,
       max(earlier.slot_load) FILTER (minutes = 10080) AS lag_7d
FROM wanted AS w
LEFT JOIN loads AS earlier
    ON earlier.cell_id = w.cell_id AND earlier.slot_start = w.slot_start - to_minutes(minutes)
GROUP BY ALL
