-- The header names and unquoted fields of each data line of the CSV exports.
WITH lines AS (
    SELECT file_path, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS number
    FROM (SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS all_lines
          FROM reference_files
          WHERE file_path LIKE 'topology/%' OR file_path LIKE 'neighbors/%')
), split AS (
    SELECT file_path, number,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS fields
    FROM lines WHERE line <> ''
)
SELECT split_part(file_path, '/', 1) AS folder,
       header.fields AS names,
       list_transform(data.fields, lambda token: {{typed_token}}) AS fields
FROM split AS data JOIN split AS header USING (file_path)
WHERE header.number = 1 AND data.number > 1
