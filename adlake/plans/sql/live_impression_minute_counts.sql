SELECT 'Warehouse/Advertising' AS namespace, 'Impressions' AS name,
       date_trunc('minute', arrived_at AT TIME ZONE 'UTC') AS "at", count(*)::DOUBLE AS value
FROM ad_impressions GROUP BY 3
