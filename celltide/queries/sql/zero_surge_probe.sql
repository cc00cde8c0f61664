SELECT cell_id, collection_timestamp, market, dl_prb_utilization_pct,
       min(event_id) FILTER (surge_multiplier_estimate = 0) AS event_id
FROM (SELECT *, row_number() OVER () AS row_key FROM ({{venue_rows}}))
JOIN events_calendar USING (venue_id)
WHERE collection_timestamp BETWEEN event_start_ts AND event_end_ts
GROUP BY row_key, cell_id, collection_timestamp, market, dl_prb_utilization_pct
HAVING max(surge_multiplier_estimate) = 0
