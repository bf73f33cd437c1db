-- Per run day: advertising rows of that impression day, traffic rows of that day, warehouse totals.
WITH loads AS (
  SELECT 'impressions' AS table_name, d AS day, impression_id IS NOT NULL AND ad_id IS NOT NULL AND occurred_at IS NOT NULL AND coalesce(octet_length(encode(impression_id)), 0) <= 64 AND coalesce(octet_length(encode(ad_id)), 0) <= 64 AS ok
  FROM lake_impressions JOIN run_days ON occurred_at >= d AND occurred_at < d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
  UNION ALL
  SELECT 'impressions_spectrum', d, impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(impression_id)), 0) <= 255 AND coalesce(octet_length(encode(ad_id)), 0) <= 255
  FROM lake_impressions JOIN run_days ON occurred_at BETWEEN d AND d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
  UNION ALL
  SELECT 'clicks' AS table_name, d AS day, click_id IS NOT NULL AND impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(click_id)), 0) <= 64 AND coalesce(octet_length(encode(impression_id)), 0) <= 64 AND coalesce(octet_length(encode(ad_id)), 0) <= 64 AS ok
  FROM lake_clicks JOIN run_days ON occurred_at >= d AND occurred_at < d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
  UNION ALL
  SELECT 'clicks_spectrum', d, click_id IS NOT NULL AND impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(click_id)), 0) <= 255 AND coalesce(octet_length(encode(impression_id)), 0) <= 255 AND coalesce(octet_length(encode(ad_id)), 0) <= 255
  FROM lake_clicks JOIN run_days ON occurred_at BETWEEN d AND d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
  UNION ALL
  SELECT 'advertising' AS table_name, d AS day, ad_id IS NOT NULL AND impression_at IS NOT NULL AND coalesce(octet_length(encode(ad_id)), 0) <= 64 AS ok
  FROM advertising_table JOIN run_days ON impression_at >= d AND impression_at < d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
  UNION ALL
  SELECT 'advertising_spectrum', d, ad_id IS NOT NULL AND impression_at IS NOT NULL AND coalesce(octet_length(encode(ad_id)), 0) <= 255
  FROM advertising_table JOIN run_days ON impression_at BETWEEN d AND d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
  UNION ALL
  SELECT 'raw_impressions_spectrum', d, (CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END) IS NOT NULL AND impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(impression_id)), 0) <= 255 AND coalesce(octet_length(encode(ad_id)), 0) <= 255
  FROM ad_impressions JOIN run_days ON CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) = d
   AND occurred_at BETWEEN strftime(d, '%Y-%m-%d') || ' 00:00:00' AND strftime(d + INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00'
  UNION ALL
  SELECT 'raw_clicks_spectrum', d, (CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END) IS NOT NULL AND click_id IS NOT NULL AND impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(click_id)), 0) <= 255 AND coalesce(octet_length(encode(impression_id)), 0) <= 255 AND coalesce(octet_length(encode(ad_id)), 0) <= 255
  FROM ad_clicks JOIN run_days ON CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) = d
   AND occurred_at BETWEEN strftime(d, '%Y-%m-%d') || ' 00:00:00' AND strftime(d + INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00'
),
adv AS (SELECT CAST(impression_at AS DATE) AS d, count(*) AS n FROM advertising_table GROUP BY 1),
flagged AS (
  SELECT ad_id, CAST(impression_at AS DATE) AS d, click_at IS NOT NULL AS clicked FROM advertising_table
), traffic AS (
  SELECT d, count(*) AS n FROM (
    SELECT ad_id, d FROM flagged GROUP BY ad_id, d
    HAVING count(*) FILTER (WHERE NOT clicked) > 0 AND count(*) FILTER (WHERE clicked) > 0
  ) GROUP BY d
), wh AS (
  SELECT day, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS set_aside FROM loads GROUP BY day
)
SELECT r.d AS day, coalesce(adv.n, 0) AS advertising_rows, coalesce(traffic.n, 0) AS traffic_rows,
       coalesce(wh.loaded, 0) AS warehouse_loaded, coalesce(wh.set_aside, 0) AS warehouse_set_aside
FROM run_days r
LEFT JOIN adv ON adv.d = r.d LEFT JOIN traffic ON traffic.d = r.d LEFT JOIN wh ON wh.day = r.d
