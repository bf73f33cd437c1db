SELECT namespace, name, dimensions, date_trunc('minute', "at" AT TIME ZONE 'UTC') AS period_start,
       CAST(avg(value) AS DOUBLE) AS value
FROM metric_points
WHERE name IN ('Success','IncomingRecords','IncomingBytes','PutRecordBatch.Requests')
GROUP BY namespace, name, dimensions, 4
