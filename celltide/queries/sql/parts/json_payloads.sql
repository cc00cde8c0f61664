-- Each JSON message with its `record`, which is null unless the payload is a JSON object.
SELECT message_id, arrived_at, decode(payload) AS text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS record
FROM pm_messages
