SELECT r.*, special_venue_id AS venue_id
FROM ({{on_air_rows}}) AS r JOIN topology USING (cell_id)
WHERE special_venue_id IS NOT NULL
