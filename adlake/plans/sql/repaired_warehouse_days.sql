-- Per warehouse table and day: rows after the daily loads, copies missing and copies too many against the table's source, rows after the repair.
WITH kinds AS (
  SELECT 'impressions' AS kind, true AS has_ids, NULL AS click_id, impression_id, ad_id, NULL::TIMESTAMP AS click_at,
         occurred_at AS sent, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrived,
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS event_at
  FROM ad_impressions
  UNION ALL
  SELECT 'clicks', click_id IS NOT NULL, click_id, impression_id, ad_id, NULL, occurred_at, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE),
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END
  FROM ad_clicks
), source AS (
  SELECT kind, has_ids AND impression_id IS NOT NULL AS complete, click_id, impression_id, ad_id, event_at, click_at, sent, arrived,
         date_trunc('month', arrived) AS filed FROM kinds WHERE event_at IS NOT NULL
  UNION ALL
  SELECT 'advertising', true, NULL, NULL, ad_id, impression_at, click_at, NULL, NULL, date_trunc('month', impression_at) FROM advertising_table
), tables AS (
  SELECT * FROM (VALUES ('impressions', 'impressions', 'staged', 64), ('clicks', 'clicks', 'staged', 64), ('advertising', 'advertising', 'staged', 64),
    ('impressions_spectrum', 'impressions', 'direct', 255), ('clicks_spectrum', 'clicks', 'direct', 255), ('advertising_spectrum', 'advertising', 'direct', 255),
    ('raw_impressions_spectrum', 'impressions', 'raw', 255), ('raw_clicks_spectrum', 'clicks', 'raw', 255)) AS t(table_name, kind, load, longest)
), fitting AS (
  SELECT table_name, load, CAST(event_at AS DATE) AS day, click_id, impression_id, ad_id, date_trunc('millisecond', event_at) AS shown, date_trunc('millisecond', click_at) AS clicked, event_at, sent, arrived, filed
  FROM source JOIN tables USING (kind)
  WHERE complete AND ad_id IS NOT NULL AND octet_length(encode(ad_id)) <= longest
    AND coalesce(octet_length(encode(impression_id)), 0) <= longest AND coalesce(octet_length(encode(click_id)), 0) <= longest
), copies AS (
  SELECT table_name, day, click_id, impression_id, ad_id, shown, clicked, 0 AS loaded, 1 AS wanted FROM fitting
  UNION ALL
  SELECT table_name, day, click_id, impression_id, ad_id, shown, clicked, 1, 0 FROM fitting JOIN run_days ON CASE load
    WHEN 'staged' THEN event_at >= d AND event_at < d + INTERVAL 1 DAY AND filed = date_trunc('month', d)
    WHEN 'direct' THEN event_at BETWEEN d AND d + INTERVAL 1 DAY AND filed = date_trunc('month', d)
    ELSE arrived = d AND sent BETWEEN strftime(d, '%Y-%m-%d') || ' 00:00:00' AND strftime(d + INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00' END
), compared AS (
  SELECT table_name, day, sum(loaded) AS loaded, sum(wanted) AS wanted
  FROM copies GROUP BY table_name, day, click_id, impression_id, ad_id, shown, clicked
)
SELECT table_name, day, CAST(sum(loaded) AS BIGINT) AS rows_before, CAST(sum(greatest(wanted - loaded, 0)) AS BIGINT) AS added,
       CAST(sum(greatest(loaded - wanted, 0)) AS BIGINT) AS removed, CAST(sum(wanted) AS BIGINT) AS rows_after
FROM compared GROUP BY table_name, day
