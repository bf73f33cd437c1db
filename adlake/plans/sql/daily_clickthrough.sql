WITH flagged AS (
  SELECT ad_id, strftime(impression_at, '%Y-%m-%d') AS day, click_at IS NOT NULL AS clicked
  FROM advertising_rows WHERE impression_at IS NOT NULL
)
SELECT ad_id, day,
       count(*) FILTER (WHERE NOT clicked) AS impressions,
       count(*) FILTER (WHERE clicked) AS clicks,
       (count(*) FILTER (WHERE clicked))::DOUBLE / count(*) AS clickthrough_rate
FROM flagged GROUP BY ad_id, day
