-- Closed day slices within the day's month partition: a midnight row loads on two days.
SELECT click_id, impression_id, ad_id, occurred_at FROM lake_clicks JOIN run_days
  ON occurred_at BETWEEN d AND d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
WHERE click_id IS NOT NULL AND impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(click_id)), 0) <= 255 AND coalesce(octet_length(encode(impression_id)), 0) <= 255 AND coalesce(octet_length(encode(ad_id)), 0) <= 255
