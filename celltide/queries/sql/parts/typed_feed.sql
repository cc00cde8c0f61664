SELECT event_id, venue_id, event_name, event_category,
       TRY_CAST(expected_attendance AS INT) AS expected_attendance,
       times[1].time AS event_start_ts,
       times[2].time AS event_end_ts,
       surge_multiplier_estimate::FLOAT AS surge_multiplier_estimate,
       feed_date
FROM (SELECT *, list_transform([event_start_ts, event_end_ts], lambda token: {{typed_token}}) AS times
      FROM event_feed)
