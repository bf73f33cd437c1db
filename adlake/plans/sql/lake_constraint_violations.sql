WITH adv AS (SELECT * FROM advertising_rows WHERE impression_at IS NOT NULL),
checks AS (
  SELECT 'impressions' AS table_name, 'impression_id' AS column_name, 'null' AS violation, count(*) FILTER (WHERE impression_id IS NULL) AS rows FROM lake_impressions
  UNION ALL SELECT 'impressions', 'ad_id', 'null', count(*) FILTER (WHERE ad_id IS NULL) FROM lake_impressions
  UNION ALL SELECT 'impressions', 'occurred_at', 'null', count(*) FILTER (WHERE occurred_at IS NULL) FROM lake_impressions
  UNION ALL SELECT 'impressions', 'impression_id', 'too_long', count(*) FILTER (WHERE octet_length(encode(impression_id)) > 64) FROM lake_impressions
  UNION ALL SELECT 'impressions', 'ad_id', 'too_long', count(*) FILTER (WHERE octet_length(encode(ad_id)) > 64) FROM lake_impressions
  UNION ALL SELECT 'clicks', 'click_id', 'null', count(*) FILTER (WHERE click_id IS NULL) FROM lake_clicks
  UNION ALL SELECT 'clicks', 'impression_id', 'null', count(*) FILTER (WHERE impression_id IS NULL) FROM lake_clicks
  UNION ALL SELECT 'clicks', 'ad_id', 'null', count(*) FILTER (WHERE ad_id IS NULL) FROM lake_clicks
  UNION ALL SELECT 'clicks', 'click_id', 'too_long', count(*) FILTER (WHERE octet_length(encode(click_id)) > 64) FROM lake_clicks
  UNION ALL SELECT 'clicks', 'impression_id', 'too_long', count(*) FILTER (WHERE octet_length(encode(impression_id)) > 64) FROM lake_clicks
  UNION ALL SELECT 'clicks', 'ad_id', 'too_long', count(*) FILTER (WHERE octet_length(encode(ad_id)) > 64) FROM lake_clicks
  UNION ALL SELECT 'advertising', 'ad_id', 'null', count(*) FILTER (WHERE ad_id IS NULL) FROM adv
  UNION ALL SELECT 'advertising', 'impression_at', 'null', count(*) FILTER (WHERE impression_at IS NULL) FROM adv
  UNION ALL SELECT 'advertising', 'ad_id', 'too_long', count(*) FILTER (WHERE octet_length(encode(ad_id)) > 64) FROM adv
)
SELECT table_name, column_name, violation, rows FROM checks WHERE rows > 0
