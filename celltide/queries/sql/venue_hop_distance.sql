WITH RECURSIVE links AS ({{inventory_links}}), reached(cell_id, hops, venue_id) USING KEY (cell_id) AS (
    SELECT cell_id, 0, special_venue_id FROM topology WHERE special_venue_id IS NOT NULL
    UNION ALL
    SELECT b, min(hops) + 1, min(venue_id)
    FROM reached JOIN links ON a = cell_id
    WHERE b NOT IN (SELECT cell_id FROM recurring.reached)
    GROUP BY b
)
SELECT cell_id, hops, venue_id FROM topology LEFT JOIN reached USING (cell_id)
