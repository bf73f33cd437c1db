SELECT 'raw_impressions' AS table_name,
       strftime(arrived_at AT TIME ZONE 'UTC', '%Y') AS partition_0, strftime(arrived_at AT TIME ZONE 'UTC', '%m') AS partition_1,
       strftime(arrived_at AT TIME ZONE 'UTC', '%d') AS partition_2, strftime(arrived_at AT TIME ZONE 'UTC', '%H') AS partition_3,
       count(*) AS rows
FROM ad_impressions GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'raw_clicks',
       strftime(arrived_at AT TIME ZONE 'UTC', '%Y'), strftime(arrived_at AT TIME ZONE 'UTC', '%m'),
       strftime(arrived_at AT TIME ZONE 'UTC', '%d'), strftime(arrived_at AT TIME ZONE 'UTC', '%H'),
       count(*)
FROM ad_clicks GROUP BY 2, 3, 4, 5
