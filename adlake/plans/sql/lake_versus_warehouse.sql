WITH lake AS (
  SELECT impression_id, ad_id, occurred_at, count(*) AS n FROM lake_impressions
  WHERE impression_id IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL
), staged AS (
  SELECT i.impression_id, i.ad_id, i.occurred_at, count(*) AS n FROM lake_impressions i JOIN run_days
    ON i.occurred_at >= d AND i.occurred_at < d + INTERVAL 1 DAY AND i.year = year(d) AND i.month = month(d)
  WHERE i.impression_id IS NOT NULL AND i.ad_id IS NOT NULL AND octet_length(encode(i.impression_id)) <= 64
    AND octet_length(encode(i.ad_id)) <= 64 GROUP BY ALL
), direct AS (
  SELECT i.impression_id, i.ad_id, i.occurred_at, count(*) AS n FROM lake_impressions i JOIN run_days
    ON i.occurred_at BETWEEN d AND d + INTERVAL 1 DAY AND i.year = year(d) AND i.month = month(d)
  WHERE i.impression_id IS NOT NULL AND i.ad_id IS NOT NULL AND octet_length(encode(i.impression_id)) <= 255
    AND octet_length(encode(i.ad_id)) <= 255 GROUP BY ALL
), keys AS (
  SELECT impression_id, ad_id, occurred_at FROM lake UNION SELECT impression_id, ad_id, occurred_at FROM staged
  UNION SELECT impression_id, ad_id, occurred_at FROM direct
)
SELECT k.impression_id, k.ad_id, k.occurred_at,
       coalesce(l.n, 0) AS lake_count, coalesce(s.n, 0) AS staged_count, coalesce(d.n, 0) AS direct_count
FROM keys k
LEFT JOIN lake l ON l.impression_id = k.impression_id AND l.ad_id = k.ad_id AND l.occurred_at = k.occurred_at
LEFT JOIN staged s ON s.impression_id = k.impression_id AND s.ad_id = k.ad_id AND s.occurred_at = k.occurred_at
LEFT JOIN direct d ON d.impression_id = k.impression_id AND d.ad_id = k.ad_id AND d.occurred_at = k.occurred_at
WHERE NOT (coalesce(l.n, 0) = coalesce(s.n, 0) AND coalesce(s.n, 0) = coalesce(d.n, 0))
