-- Lake form of the captured tables, as common table expressions the reference queries share:
-- occurred_at read as a UTC time when its trimmed text is yyyy-MM-dd[ T]HH:mm:ss[.f{1,6}],
-- year and month from the UTC arrival instant.
lake_impressions AS (
  SELECT impression_id, ad_id,
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS occurred_at,
         CAST(year(arrived_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(arrived_at AT TIME ZONE 'UTC') AS INTEGER) AS month
  FROM ad_impressions
),
lake_clicks AS (
  SELECT impression_id, click_id, ad_id,
         CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS occurred_at,
         CAST(year(arrived_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(arrived_at AT TIME ZONE 'UTC') AS INTEGER) AS month
  FROM ad_clicks
),
advertising_rows AS (
  SELECT i.ad_id, i.occurred_at AS impression_at, c.occurred_at AS click_at
  FROM lake_impressions i LEFT JOIN lake_clicks c
    ON i.ad_id = c.ad_id AND i.impression_id = c.impression_id
),
advertising_table AS (
  SELECT ad_id, impression_at, click_at, CAST(year(impression_at) AS INTEGER) AS year, CAST(month(impression_at) AS INTEGER) AS month
  FROM advertising_rows WHERE impression_at IS NOT NULL
),
run_days AS (
  SELECT CAST(d AS DATE) AS d FROM unnest(generate_series(TIMESTAMP '2026-06-25', TIMESTAMP '2026-07-04', INTERVAL 1 DAY)) AS t(d)
)
