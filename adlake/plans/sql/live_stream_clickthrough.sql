WITH i AS (SELECT date_trunc('minute', arrived_at AT TIME ZONE 'UTC') AS m, count(*)::DOUBLE AS n FROM ad_impressions GROUP BY 1),
     c AS (SELECT date_trunc('minute', arrived_at AT TIME ZONE 'UTC') AS m, count(*)::DOUBLE AS n FROM ad_clicks GROUP BY 1)
SELECT coalesce(i.m, c.m) AS "at", i.n AS impressions, c.n AS clicks, c.n / i.n AS ctr
FROM i FULL JOIN c ON i.m = c.m
