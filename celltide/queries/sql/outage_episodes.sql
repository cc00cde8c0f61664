WITH states AS (
    SELECT cell_id, collection_timestamp AS at_time, bool_or(is_outage) AS down
    FROM pm_history
    WHERE cell_id IS NOT NULL AND collection_timestamp IS NOT NULL AND is_outage IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (NOT down) OVER cell AS ups_so_far,
           lead(at_time) OVER cell AS next_time
    FROM states WINDOW cell AS (PARTITION BY cell_id ORDER BY at_time)
)
SELECT cell_id, min(at_time) AS first_down, max(at_time) AS last_down, count(*) AS down_reports,
       last(next_time ORDER BY at_time) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_down)) / 60e6 AS outage_minutes
FROM runs WHERE down
GROUP BY cell_id, ups_so_far
