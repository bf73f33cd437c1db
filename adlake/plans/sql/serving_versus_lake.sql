-- Stored serving rows against daily traffic recomputed from the lake, for the scheduled days.
WITH flagged AS (
  SELECT ad_id, strftime(impression_at, '%Y-%m-%d') AS day, click_at IS NOT NULL AS clicked
  FROM advertising_rows WHERE impression_at IS NOT NULL
), lake AS (
  SELECT ad_id, day, count(*) FILTER (WHERE NOT clicked) AS lake_impressions, count(*) FILTER (WHERE clicked) AS lake_clicks
  FROM flagged GROUP BY ad_id, day
  HAVING count(*) FILTER (WHERE NOT clicked) > 0 AND count(*) FILTER (WHERE clicked) > 0
), days AS (SELECT strftime(d, '%Y-%m-%d') AS day FROM run_days),
stored AS (
  SELECT DISTINCT ad_id, day, impressions AS stored_impressions, clicks AS stored_clicks
  FROM traffic_store WHERE day IN (SELECT day FROM days)
), l AS (SELECT * FROM lake WHERE day IN (SELECT day FROM days))
SELECT coalesce(s.ad_id, l.ad_id) AS ad_id, coalesce(s.day, l.day) AS day,
       s.stored_impressions, s.stored_clicks, l.lake_impressions, l.lake_clicks
FROM stored s FULL JOIN l ON s.ad_id = l.ad_id AND s.day = l.day
WHERE s.stored_impressions IS DISTINCT FROM l.lake_impressions OR s.stored_clicks IS DISTINCT FROM l.lake_clicks
