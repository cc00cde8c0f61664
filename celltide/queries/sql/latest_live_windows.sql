SELECT cell_id,
       row_number() OVER (PARTITION BY cell_id ORDER BY window_start DESC)::INT AS recency,
       window_start,
       timezone('America/Los_Angeles', timezone('UTC', window_start)) AS local_window_start,
       COLUMNS('^rolling_')
FROM ({{live_windows}})
WHERE window_end <= '2025-11-04 19:30'
QUALIFY recency <= 3
