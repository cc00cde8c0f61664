WITH measured AS (SELECT * FROM pm_history WHERE collection_date = '2025-11-02')
SELECT *, false AS anomaly_flag FROM ({{kpi_windows}})
