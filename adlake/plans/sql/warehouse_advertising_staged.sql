-- Half-open day slices within the day's month partition, constraint-checked (64-byte texts).
SELECT ad_id, impression_at, click_at FROM advertising_table JOIN run_days
  ON impression_at >= d AND impression_at < d + INTERVAL 1 DAY AND year = year(d) AND month = month(d)
WHERE ad_id IS NOT NULL AND impression_at IS NOT NULL AND coalesce(octet_length(encode(ad_id)), 0) <= 64
