WITH declared AS (
    SELECT column_name, row_number() OVER ()::INT AS ordinal FROM (DESCRIBE pm_history)
), offered AS (
    SELECT is_outage IS NOT NULL AND is_saturated IS NOT NULL AND dq_passed IS NOT NULL AS admitted,
           COLUMNS(*) IS NULL
    FROM pm_history
), cells AS (
    UNPIVOT offered ON COLUMNS(* EXCLUDE (admitted)) INTO NAME column_name VALUE is_null
)
SELECT column_name, ordinal, column_name <> 'dl_throughput_mbps' AS required_before,
       column_name IN ('is_outage', 'is_saturated', 'dq_passed', 'load_ts') AS required_after,
       count(*) FILTER (admitted AND NOT is_null) AS stored_values,
       count(*) FILTER (admitted AND is_null) AS stored_nulls,
       count(*) FILTER (NOT admitted AND is_null) AS refused_nulls
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY ALL
