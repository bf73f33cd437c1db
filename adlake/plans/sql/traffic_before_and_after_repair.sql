-- Daily traffic of all rows, beside that of the rows left once rows equal in all but their arrival are one.
WITH events AS (
  SELECT 'before' AS side, impression_id, ad_id, occurred_at FROM lake_impressions
  UNION ALL
  SELECT 'after', impression_id, ad_id,
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END
  FROM (SELECT DISTINCT impression_id, ad_id, occurred_at, batch_id FROM ad_impressions)
), answers AS (
  SELECT 'before' AS side, impression_id, ad_id, occurred_at FROM lake_clicks
  UNION ALL
  SELECT 'after', impression_id, ad_id,
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END
  FROM (SELECT DISTINCT impression_id, click_id, ad_id, occurred_at, batch_id FROM ad_clicks)
), counts AS (
  SELECT e.side, e.ad_id, strftime(e.occurred_at, '%Y-%m-%d') AS day,
         count(*) FILTER (WHERE a.occurred_at IS NULL) AS impressions, count(a.occurred_at) AS clicks
  FROM events e LEFT JOIN answers a ON a.side = e.side AND a.ad_id = e.ad_id AND a.impression_id = e.impression_id
  WHERE e.occurred_at IS NOT NULL
  GROUP BY ALL
)
SELECT b.ad_id, b.day, b.impressions AS impressions_before, b.clicks AS clicks_before,
       coalesce(a.impressions, 0) AS impressions, coalesce(a.clicks, 0) AS clicks
FROM counts b LEFT JOIN counts a ON a.side = 'after' AND a.ad_id = b.ad_id AND a.day = b.day
WHERE b.side = 'before'
