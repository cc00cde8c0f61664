WITH kept AS ({{on_air_rows}})
SELECT cell_id, collection_timestamp, market, 'HIGH' AS confidence_tier, dl_prb_utilization_pct,
       COLUMNS('^prb_')
FROM ({{lagged_rows}})
WHERE market = 'Alderhaven'
