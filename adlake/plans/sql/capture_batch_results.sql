-- The capture response per valid batch, from the per-event checks.
WITH checks AS (
  WITH parsed AS (
  SELECT request_id, kind, CASE WHEN coalesce(json_valid(body), false) THEN body::JSON END AS j
  FROM capture_requests
), batches AS (
  SELECT request_id, kind, j, json_array_length(j, '$.' || kind) AS n
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_keys(j) = [kind] AND json_type(j, '$.' || kind) = 'ARRAY'
    AND json_array_length(j, '$.' || kind) BETWEEN 1 AND 500
), events AS (
  SELECT request_id, kind, pos, json_extract(j, '$.' || kind || '[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS pos FROM batches)
), facts AS (
  SELECT request_id, pos, e, json_type(e) = 'OBJECT' AS is_object,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_keys(e) END AS keys,
         CASE WHEN kind = 'clicks' THEN ['impression_id', 'click_id', 'ad_id', 'occurred_at']
              ELSE ['impression_id', 'ad_id', 'occurred_at'] END AS allowed,
         CASE WHEN kind = 'clicks' THEN ['impression_id', 'ad_id', 'occurred_at']
              ELSE ['ad_id', 'occurred_at'] END AS required
  FROM events
), coded AS (
  SELECT request_id, pos,
    CASE
      WHEN NOT is_object THEN 'not_object'
      WHEN NOT list_has_all(allowed, keys) THEN 'unknown_field'
      WHEN NOT list_has_all(keys, required) THEN 'missing_field'
      WHEN NOT coalesce(list_bool_and(list_transform(keys, lambda k: json_type(e, '$."' || k || '"') = 'VARCHAR')), true) THEN 'not_string'
      WHEN NOT coalesce(regexp_full_match(json_extract_string(e, '$.impression_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), true)
        OR NOT coalesce(regexp_full_match(json_extract_string(e, '$.click_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), true)
        OR NOT coalesce(regexp_full_match(json_extract_string(e, '$.ad_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), true)
        THEN 'bad_id'
      WHEN NOT (regexp_full_match(json_extract_string(e, '$.occurred_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                AND TRY_CAST(json_extract_string(e, '$.occurred_at') AS TIMESTAMP) IS NOT NULL) THEN 'bad_time'
    END AS error_code
  FROM facts
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, error_code IS NULL AS valid, error_code FROM coded
)
SELECT request_id, CAST(count(*) AS INTEGER) AS events,
       CAST(count(*) FILTER (WHERE valid) AS INTEGER) AS accepted,
       CAST(count(*) FILTER (WHERE NOT valid) AS INTEGER) AS failed_count,
       coalesce(list_sort(list(pos) FILTER (WHERE NOT valid)), []::INTEGER[]) AS failed_positions
FROM checks GROUP BY request_id
