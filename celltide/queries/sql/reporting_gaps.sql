SELECT cell_id, slot_start + INTERVAL 15 MINUTE AS gap_start,
       lead(slot_start) OVER (PARTITION BY cell_id ORDER BY slot_start) AS gap_end,
       date_diff('minute', gap_start, gap_end) // 15 AS missing_slots
FROM (SELECT DISTINCT cell_id, time_bucket(INTERVAL 15 MINUTE, collection_timestamp) AS slot_start
      FROM pm_history WHERE cell_id IS NOT NULL AND collection_timestamp IS NOT NULL)
QUALIFY missing_slots > 0
