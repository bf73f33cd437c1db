SELECT namespace, name, dimensions, date_trunc('minute', "at" AT TIME ZONE 'UTC') AS period_start,
       CAST(sum(value) AS DOUBLE) AS value
FROM metric_points
WHERE name IN ('Count','4XXError','5XXError','Invocations','Errors','Throttles','IncomingRecords','IncomingBytes','PutRecordBatch.Requests')
GROUP BY namespace, name, dimensions, 4
