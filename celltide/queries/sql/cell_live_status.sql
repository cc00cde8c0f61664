WITH latest AS (
    SELECT *, row_number() OVER (ORDER BY window_start DESC)::INT AS recency
    FROM ({{live_windows}})
    WHERE cell_id = 'CELL000001' AND window_end <= TIMESTAMP '2025-11-04 19:30'
    QUALIFY recency <= 3
), strongest AS (
    FROM events_calendar
    WHERE TIMESTAMP '2025-11-04 19:30' BETWEEN event_start_ts AND event_end_ts
    QUALIFY row_number() OVER (
        PARTITION BY venue_id ORDER BY surge_multiplier_estimate DESC NULLS LAST, event_name) = 1
)
SELECT cell_id, coalesce(recency, 0) AS recency, window_start, rolling_ul_utilization_pct,
       rolling_dl_throughput_mbps, rolling_active_ue_count, special_venue_id, event_name,
       surge_multiplier_estimate
FROM (SELECT 'CELL000001' AS cell_id)
LEFT JOIN latest USING (cell_id)
LEFT JOIN topology USING (cell_id)
LEFT JOIN strongest ON venue_id = special_venue_id
