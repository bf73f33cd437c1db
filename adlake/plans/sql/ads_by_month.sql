-- Impressions by (ad_id, impression_id) at their earliest time, each with its earliest click; unnamed rows by themselves.
WITH shown AS (
  SELECT ad_id, impression_id, min(occurred_at) AS at FROM lake_impressions
  WHERE occurred_at IS NOT NULL AND impression_id IS NOT NULL GROUP BY ad_id, impression_id
  UNION ALL
  SELECT ad_id, NULL, occurred_at FROM lake_impressions WHERE occurred_at IS NOT NULL AND impression_id IS NULL
), first_clicks AS (
  SELECT ad_id, impression_id, min(occurred_at) AS click_at, true AS clicked FROM lake_clicks GROUP BY ad_id, impression_id
)
SELECT s.ad_id, strftime(s.at, '%Y-%m') AS month, count(*) AS impressions, count(c.clicked) AS clicked,
       count(c.clicked) / count(*) AS clickthrough_rate,
       median(date_diff('microsecond', s.at, c.click_at) / 1e6) AS median_seconds_to_click
FROM shown s LEFT JOIN first_clicks c ON c.ad_id = s.ad_id AND c.impression_id = s.impression_id
GROUP BY s.ad_id, month
