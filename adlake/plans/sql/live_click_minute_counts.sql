SELECT 'Warehouse/Advertising' AS namespace, 'Clicks' AS name,
       date_trunc('minute', arrived_at AT TIME ZONE 'UTC') AS "at", count(*)::DOUBLE AS value
FROM ad_clicks GROUP BY 3
