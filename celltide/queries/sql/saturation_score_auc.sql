-- The area under the curve by the rank-sum formula.
WITH loads AS ({{slot_loads}}), leads AS (SELECT unnest([15, 60, 120, 1440]) AS lead_minutes),
ranked AS (
    SELECT lead_minutes, own.slot_load >= 80 AS positive,
           rank() OVER (PARTITION BY lead_minutes ORDER BY earlier.slot_load)
           + (count(*) OVER (PARTITION BY lead_minutes, earlier.slot_load) - 1) / 2 AS mid_rank
    FROM (SELECT *, slot_start - to_minutes(lead_minutes) AS scored_at FROM loads, leads) AS own
    JOIN loads AS earlier ON earlier.cell_id = own.cell_id AND earlier.slot_start = scored_at
)
SELECT lead_minutes, count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM leads LEFT JOIN ranked USING (lead_minutes)
GROUP BY lead_minutes
