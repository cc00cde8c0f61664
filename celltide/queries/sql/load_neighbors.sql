SELECT fields[1].text AS cell_id, fields[2].text AS neighbor_cell_id
FROM ({{csv_lines}})
WHERE folder = 'neighbors'
