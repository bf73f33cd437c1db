WITH flagged AS (
  SELECT ad_id, strftime(impression_at, '%Y-%m-%d') AS day, click_at IS NOT NULL AS clicked
  FROM advertising_rows WHERE impression_at IS NOT NULL
), unclicked AS (
  SELECT ad_id, day, count(*) AS impressions FROM flagged WHERE NOT clicked GROUP BY ad_id, day
), clicked AS (
  SELECT ad_id, day, count(*) AS clicks FROM flagged WHERE clicked GROUP BY ad_id, day
)
SELECT coalesce(u.ad_id, c.ad_id) AS ad_id, coalesce(u.day, c.day) AS day,
       coalesce(u.impressions, 0) AS impressions, coalesce(c.clicks, 0) AS clicks
FROM unclicked u FULL JOIN clicked c ON u.ad_id = c.ad_id AND u.day = c.day
