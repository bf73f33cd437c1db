-- Serving table after saved requests are replayed: their accepted events join the lake, and the days they touch are counted anew.
WITH parsed AS (
  SELECT request_id, kind, received_at, CASE WHEN coalesce(json_valid(body), false) THEN body::JSON END AS j
  FROM saved_requests
), batches AS (
  SELECT request_id, kind, received_at, j, json_array_length(j, '$.' || kind) AS n
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_keys(j) = [kind] AND json_type(j, '$.' || kind) = 'ARRAY'
    AND json_array_length(j, '$.' || kind) BETWEEN 1 AND 500
), events AS (
  SELECT request_id, kind, received_at, pos, json_extract(j, '$.' || kind || '[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS pos FROM batches)
), facts AS (
  SELECT request_id, kind, received_at, pos, e, json_type(e) = 'OBJECT' AS is_object,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_keys(e) END AS keys,
         CASE WHEN kind = 'clicks' THEN ['impression_id', 'click_id', 'ad_id', 'occurred_at']
              ELSE ['impression_id', 'ad_id', 'occurred_at'] END AS allowed,
         CASE WHEN kind = 'clicks' THEN ['impression_id', 'ad_id', 'occurred_at']
              ELSE ['ad_id', 'occurred_at'] END AS required
  FROM events
), coded AS (
  SELECT request_id, kind, received_at, pos, e,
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
), replayed AS (
  SELECT kind, json_extract_string(e, '$.impression_id') AS impression_id, json_extract_string(e, '$.ad_id') AS ad_id,
         TRY_CAST(json_extract_string(e, '$.occurred_at') AS TIMESTAMP) AS occurred_at
  FROM coded WHERE error_code IS NULL
), shown AS (
  SELECT impression_id, ad_id, occurred_at, false AS again FROM lake_impressions
  UNION ALL SELECT impression_id, ad_id, occurred_at, true FROM replayed WHERE kind = 'impressions'
), clicked AS (
  SELECT impression_id, ad_id, occurred_at, false AS again FROM lake_clicks
  UNION ALL SELECT impression_id, ad_id, occurred_at, true FROM replayed WHERE kind = 'clicks'
), paired AS (
  SELECT i.ad_id, strftime(i.occurred_at, '%Y-%m-%d') AS day, c.occurred_at IS NOT NULL AS clicked, i.again OR coalesce(c.again, false) AS again
  FROM shown i LEFT JOIN clicked c ON i.ad_id = c.ad_id AND i.impression_id = c.impression_id
  WHERE i.occurred_at IS NOT NULL
), updates AS (
  SELECT ad_id, day, count(*) FILTER (WHERE NOT clicked) AS impressions, count(*) FILTER (WHERE clicked) AS clicks
  FROM paired WHERE day IN (SELECT day FROM paired WHERE again)
  GROUP BY ad_id, day
  HAVING count(*) FILTER (WHERE NOT clicked) > 0 AND count(*) FILTER (WHERE clicked) > 0
), store AS (SELECT DISTINCT ad_id, day, impressions, clicks FROM traffic_store)
SELECT s.ad_id, s.day, s.impressions, s.clicks FROM store s
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.ad_id = s.ad_id AND u.day = s.day)
UNION ALL
SELECT ad_id, day, impressions, clicks FROM updates
