-- Each timed reading once per sliding window that holds it.
SELECT *, window_start + INTERVAL 15 MINUTE AS window_end
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, collection_timestamp)
                - to_minutes(unnest([0, 5, 10])) AS window_start
      FROM ({{timed_readings}}))
