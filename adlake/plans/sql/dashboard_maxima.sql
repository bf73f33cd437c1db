SELECT namespace, name, dimensions, date_trunc('minute', "at" AT TIME ZONE 'UTC') AS period_start,
       CAST(max(value) AS DOUBLE) AS value
FROM metric_points
WHERE name IN ('DataFreshness','MillisBehindLatest','ConcurrentExecutions')
GROUP BY namespace, name, dimensions, 4
