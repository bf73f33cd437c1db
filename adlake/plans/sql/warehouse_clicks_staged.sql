-- Half-open day slices within the day's month partition, constraint-checked (64-byte texts).
SELECT click_id, impression_id, ad_id, occurred_at FROM lake_clicks JOIN run_days
  ON occurred_at >= d AND occurred_at < d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
WHERE click_id IS NOT NULL AND impression_id IS NOT NULL AND ad_id IS NOT NULL AND coalesce(octet_length(encode(click_id)), 0) <= 64 AND coalesce(octet_length(encode(impression_id)), 0) <= 64 AND coalesce(octet_length(encode(ad_id)), 0) <= 64
