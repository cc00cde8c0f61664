SELECT * FROM events_calendar
UNION ALL
SELECT 'DRILL-01', 'VEN0001', 'Readiness drill', 'Concert', 55000,
       TIMESTAMP '2025-11-04 18:30', TIMESTAMP '2025-11-04 22:30', 2.5::FLOAT
