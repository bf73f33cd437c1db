-- Service levels per day and month from the metric points themselves; a 95th percentile has to lie between p95_low and p95_high,
-- the latencies whose ranks are 1 % of the values and one more below and above the exact rank.
WITH counted AS (
  SELECT namespace, dimensions, name, value, unnest([strftime("at" AT TIME ZONE 'UTC', '%Y-%m-%d'), strftime("at" AT TIME ZONE 'UTC', '%Y-%m')]) AS period
  FROM metric_points WHERE name IN ('Count', 'Invocations', '4XXError', '5XXError', 'Errors', 'Latency', 'Duration')
), levels AS (
  SELECT namespace, dimensions, period,
         coalesce(sum(value) FILTER (WHERE name IN ('Count', 'Invocations')), 0) AS requests,
         coalesce(sum(value) FILTER (WHERE name IN ('4XXError', '5XXError', 'Errors')), 0) AS errors,
         list_sort(list(value) FILTER (WHERE name IN ('Latency', 'Duration'))) AS latencies
  FROM counted GROUP BY ALL
)
SELECT namespace, dimensions, period, requests, errors, CASE WHEN requests <> 0 THEN errors / requests END AS error_rate,
       latencies[greatest(1, CAST(ceil(0.94 * len(latencies) - 1) AS BIGINT))] AS p95_low,
       latencies[least(len(latencies), CAST(floor(0.96 * len(latencies) + 1) AS BIGINT))] AS p95_high
FROM levels
