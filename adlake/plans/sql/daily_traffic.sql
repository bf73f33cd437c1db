-- Per ad and impression day: impressions nobody clicked, and clicks; ad-days that have both.
SELECT ad_id, strftime(impression_at, '%Y-%m-%d') AS day,
       count(*) - count(click_at) AS impressions, count(click_at) AS clicks
FROM advertising_rows
WHERE impression_at IS NOT NULL
GROUP BY ALL
HAVING count(click_at) BETWEEN 1 AND count(*) - 1
