SELECT 'impressions' AS table_name, year, month, count(*) AS rows FROM lake_impressions GROUP BY year, month
UNION ALL
SELECT 'clicks', year, month, count(*) FROM lake_clicks GROUP BY year, month
