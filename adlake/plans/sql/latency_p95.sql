SELECT namespace, name, dimensions, date_trunc('minute', "at" AT TIME ZONE 'UTC') AS period_start,
       CAST(quantile_cont(value, 0.95) AS DOUBLE) AS value
FROM metric_points
WHERE name IN ('Latency','Duration')
GROUP BY namespace, name, dimensions, 4
