SELECT date_trunc('minute', "at" AT TIME ZONE 'UTC') AS "at",
       sum(value) FILTER (WHERE name = 'Impressions') AS impressions,
       sum(value) FILTER (WHERE name = 'Clicks') AS clicks,
       CASE WHEN sum(value) FILTER (WHERE name = 'Impressions') <> 0
            THEN sum(value) FILTER (WHERE name = 'Clicks') / sum(value) FILTER (WHERE name = 'Impressions') END AS ctr
FROM metric_points
WHERE namespace = 'Warehouse/Advertising' AND name IN ('Impressions', 'Clicks')
GROUP BY 1
