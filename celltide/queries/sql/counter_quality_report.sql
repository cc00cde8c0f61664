SELECT *, records / sum(records) OVER (PARTITION BY collection_date, market) AS share
FROM (
    SELECT collection_timestamp::DATE AS collection_date, market, outcome, count(*) AS records
    FROM ({{counter_records}}) LEFT JOIN topology USING (cell_id)
    GROUP BY ALL
)
