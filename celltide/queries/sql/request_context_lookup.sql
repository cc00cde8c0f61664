SELECT r.*, window_start, COLUMNS('^rolling_'), event_name, surge_multiplier_estimate
FROM score_requests AS r
ASOF LEFT JOIN ({{live_windows}}) AS w ON w.cell_id = r.cell_id AND requested_at >= window_end
LEFT JOIN topology AS t ON t.cell_id = r.cell_id
LEFT JOIN events_calendar
    ON venue_id = special_venue_id AND requested_at BETWEEN event_start_ts AND event_end_ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id
    ORDER BY surge_multiplier_estimate DESC NULLS LAST, event_name NULLS LAST)
