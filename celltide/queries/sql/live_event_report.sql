SELECT row_number() OVER (ORDER BY window_start DESC, rolling_ul_utilization_pct DESC NULLS LAST,
           cell_id, event_name NULLS LAST, expected_attendance NULLS LAST)::INT AS report_rank,
       cell_id, market, event_name, expected_attendance, rolling_ul_utilization_pct,
       rolling_active_ue_count, window_start
FROM ({{live_windows}})
JOIN topology USING (cell_id)
JOIN events_calendar ON venue_id = special_venue_id
WHERE window_end <= '2025-11-04 19:30'
  AND TIMESTAMP '2025-11-04 19:30' BETWEEN event_start_ts AND event_end_ts
QUALIFY report_rank <= 5
