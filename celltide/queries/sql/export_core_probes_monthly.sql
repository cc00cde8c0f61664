SELECT * EXCLUDE (token), coalesce(strftime(({{typed_token}}).time, '%Y-%m'), 'unknown') AS month
FROM (SELECT *, collection_timestamp AS token FROM core_probes)
