WITH counts AS (
    SELECT folder, names[i] AS column_name,
           count(*) FILTER (fields[i].text IS NULL) AS null_values,
           count(fields[i].whole) AS whole_values,
           count(fields[i].number) - count(fields[i].whole) AS decimal_values,
           count(fields[i].text) - count(fields[i].number) AS text_values
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM ({{csv_lines}}))
    GROUP BY ALL
)
SELECT folder, column_name,
       CASE WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
            WHEN decimal_values > 0 THEN 'double' ELSE 'int' END AS inferred_type,
       null_values, whole_values, decimal_values, text_values
FROM counts
