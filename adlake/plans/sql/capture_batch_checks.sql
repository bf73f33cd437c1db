-- Batch rules per posted body: one JSON object whose only key is the endpoint's kind, holding 1 to 500 events.
WITH parsed AS (
  SELECT request_id, kind, CASE WHEN coalesce(json_valid(body), false) THEN body::JSON END AS j
  FROM capture_requests
), sized AS (
  SELECT request_id, kind, j,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.' || kind) = 'ARRAY'
              THEN json_array_length(j, '$.' || kind) END AS n
  FROM parsed
)
SELECT request_id, kind,
       coalesce(json_type(j) = 'OBJECT' AND json_keys(j) = [kind] AND n BETWEEN 1 AND 500, false) AS batch_valid,
       CAST(n AS INTEGER) AS event_count
FROM sized
