SELECT * FROM ({{live_windows}})
WHERE window_end <= '2025-11-04 19:30' AND cell_id <> 'CELL000001'
UNION ALL
SELECT 'CELL000001', TIMESTAMP '2025-11-04 19:30', TIMESTAMP '2025-11-04 19:35', 98.75, 4.5, 46500
