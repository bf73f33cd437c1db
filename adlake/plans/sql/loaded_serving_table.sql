-- Stored rows, with every run day's traffic row replacing the row with its key.
WITH flagged AS (
  SELECT ad_id, strftime(impression_at, '%Y-%m-%d') AS day, click_at IS NOT NULL AS clicked
  FROM advertising_table WHERE CAST(impression_at AS DATE) IN (SELECT d FROM run_days)
), updates AS (
  SELECT ad_id, day, count(*) FILTER (WHERE NOT clicked) AS impressions, count(*) FILTER (WHERE clicked) AS clicks
  FROM flagged GROUP BY ad_id, day
  HAVING count(*) FILTER (WHERE NOT clicked) > 0 AND count(*) FILTER (WHERE clicked) > 0
), store AS (SELECT DISTINCT ad_id, day, impressions, clicks FROM traffic_store)
SELECT s.ad_id, s.day, s.impressions, s.clicks FROM store s
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.ad_id = s.ad_id AND u.day = s.day)
UNION ALL
SELECT ad_id, day, impressions, clicks FROM updates
