WITH kept AS (
    SELECT * FROM ({{on_air_rows}}) WHERE collection_date BETWEEN '2025-10-25' AND '2025-11-02'
)
SELECT * FROM ({{feature_rows}}) WHERE collection_date = '2025-11-02'
