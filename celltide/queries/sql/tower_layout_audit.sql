SELECT array_to_string(names, ',') AS layout,
       count(DISTINCT fields[1]) AS cells,
       count(*) AS readings,
       coalesce(array_to_string([n FOR n IN standard IF n NOT IN names], ','), '') AS missing_fields,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN standard], ','), '') AS extra_fields,
       len([n FOR n, place IN standard IF list_position(names, n) <> place])::INT AS moved_fields
FROM (SELECT *, {{standard_layout}} AS standard FROM ({{tower_lines}}))
WHERE len(fields) = len(names) AND fields[1] <> ''
GROUP BY names, standard
