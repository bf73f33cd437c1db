WITH raw AS (
  SELECT 'impressions' AS kind, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
         to_json(struct_pack(impression_id, ad_id, occurred_at, arrived_at, batch_id)) AS full_row, occurred_at
  FROM ad_impressions
  UNION ALL
  SELECT 'clicks', CAST(arrived_at AT TIME ZONE 'UTC' AS DATE),
         to_json(struct_pack(click_id, impression_id, ad_id, occurred_at, arrived_at, batch_id)), occurred_at
  FROM ad_clicks
)
SELECT kind, arrival_day, count(*) AS raw_rows, count(*) AS lake_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                                 AND TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS lake_null_times,
       count(DISTINCT full_row) AS distinct_raw_rows
FROM raw GROUP BY kind, arrival_day
