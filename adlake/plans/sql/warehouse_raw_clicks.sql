-- Arrival-day folders, time compared as text with the day's bounds, then read the lake's way.
WITH sliced AS (
  SELECT click_id, impression_id, ad_id, CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS occurred_at
  FROM ad_clicks JOIN run_days ON CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) = d
   AND occurred_at BETWEEN strftime(d, '%Y-%m-%d') || ' 00:00:00' AND strftime(d + INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00'
)
SELECT click_id, impression_id, ad_id, occurred_at FROM sliced
WHERE occurred_at IS NOT NULL AND click_id IS NOT NULL AND impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(click_id)), 0) <= 255 AND coalesce(octet_length(encode(impression_id)), 0) <= 255 AND coalesce(octet_length(encode(ad_id)), 0) <= 255
