-- For each arrival day: ad-days whose counts over everything known by then differ from those of the arrival day before.
WITH shown AS (
  SELECT ad_id, impression_id, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrived,
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS at
  FROM ad_impressions
), clicked AS (
  SELECT ad_id, impression_id, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrived,
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS at
  FROM ad_clicks
), runs AS (SELECT arrived AS run_day FROM shown UNION SELECT arrived FROM clicked),
pairs AS (
  SELECT s.ad_id, strftime(s.at, '%Y-%m-%d') AS day, s.arrived AS shown_on, c.arrived AS clicked_on, c.at AS click_at, s.rowid AS shown_row
  FROM (SELECT *, row_number() OVER () AS rowid FROM shown) s LEFT JOIN clicked c ON s.ad_id = c.ad_id AND s.impression_id = c.impression_id
  WHERE s.at IS NOT NULL
), each_row AS (
  SELECT run_day, ad_id, day, shown_row,
         count(*) FILTER (WHERE clicked_on <= run_day AND click_at IS NOT NULL) AS timed,
         count(*) FILTER (WHERE clicked_on <= run_day AND click_at IS NULL) AS untimed
  FROM runs JOIN pairs ON shown_on <= run_day GROUP BY ALL
), counts AS (
  SELECT run_day, ad_id, day, CAST(sum(CASE WHEN timed + untimed = 0 THEN 1 ELSE untimed END) AS BIGINT) AS impressions, CAST(sum(timed) AS BIGINT) AS clicks
  FROM each_row GROUP BY ALL
), steps AS (
  SELECT run_day, ad_id, day, coalesce(lag(impressions) OVER earlier, 0) AS impressions_before, coalesce(lag(clicks) OVER earlier, 0) AS clicks_before,
         impressions, clicks
  FROM counts WINDOW earlier AS (PARTITION BY ad_id, day ORDER BY run_day)
)
SELECT * FROM steps WHERE impressions <> impressions_before OR clicks <> clicks_before
