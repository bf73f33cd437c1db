-- One record per event under the body's kind key; fields as text, other keys sorted.
WITH parsed AS (
  SELECT request_id, kind, CASE WHEN coalesce(json_valid(body), false) THEN body::JSON END AS j
  FROM capture_requests
), arrays AS (
  SELECT request_id, kind, j, json_array_length(j, '$.' || kind) AS n
  FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.' || kind) = 'ARRAY'
), events AS (
  SELECT request_id, kind, pos, json_extract(j, '$.' || kind || '[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS pos FROM arrays)
)
SELECT request_id, kind, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.impression_id'), 'NULL') = 'NULL' THEN NULL
            WHEN json_type(e, '$.impression_id') = 'VARCHAR' THEN json_extract_string(e, '$.impression_id')
            ELSE json_extract(e, '$.impression_id')::VARCHAR END AS impression_id,
       CASE WHEN json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.click_id'), 'NULL') = 'NULL' THEN NULL
            WHEN json_type(e, '$.click_id') = 'VARCHAR' THEN json_extract_string(e, '$.click_id')
            ELSE json_extract(e, '$.click_id')::VARCHAR END AS click_id,
       CASE WHEN json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.ad_id'), 'NULL') = 'NULL' THEN NULL
            WHEN json_type(e, '$.ad_id') = 'VARCHAR' THEN json_extract_string(e, '$.ad_id')
            ELSE json_extract(e, '$.ad_id')::VARCHAR END AS ad_id,
       CASE WHEN json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.occurred_at'), 'NULL') = 'NULL' THEN NULL
            WHEN json_type(e, '$.occurred_at') = 'VARCHAR' THEN json_extract_string(e, '$.occurred_at')
            ELSE json_extract(e, '$.occurred_at')::VARCHAR END AS occurred_at,
       CASE WHEN json_type(e) = 'OBJECT'
            THEN list_sort(list_filter(json_keys(e), lambda k: k NOT IN ('impression_id', 'click_id', 'ad_id', 'occurred_at'))) END AS extra_keys
FROM events
