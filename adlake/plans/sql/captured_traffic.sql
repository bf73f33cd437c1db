-- From posted bodies to daily traffic: accepted events read the lake's way, attributed and counted.
WITH parsed AS (
  SELECT request_id, kind, received_at, CASE WHEN coalesce(json_valid(body), false) THEN body::JSON END AS j
  FROM capture_requests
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
),
landed AS (
  SELECT kind, json_extract_string(e, '$.impression_id') AS impression_id, json_extract_string(e, '$.ad_id') AS ad_id,
         json_extract_string(e, '$.occurred_at') AS occurred_at
  FROM coded WHERE error_code IS NULL
), imps AS (SELECT impression_id, ad_id, CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS t FROM landed WHERE kind = 'impressions'),
clks AS (SELECT impression_id, ad_id, CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS t FROM landed WHERE kind = 'clicks'),
adv AS (
  SELECT i.ad_id, i.t AS impression_at, c.t AS click_at
  FROM imps i LEFT JOIN clks c ON i.ad_id = c.ad_id AND i.impression_id = c.impression_id
  WHERE i.t IS NOT NULL
)
SELECT ad_id, strftime(impression_at, '%Y-%m-%d') AS day,
       count(*) FILTER (WHERE click_at IS NULL) AS impressions, count(*) FILTER (WHERE click_at IS NOT NULL) AS clicks
FROM adv GROUP BY 1, 2
HAVING count(*) FILTER (WHERE click_at IS NULL) > 0 AND count(*) FILTER (WHERE click_at IS NOT NULL) > 0
