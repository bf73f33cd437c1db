-- Per delivery stream and arrival minute, in long form.
WITH raw AS (
  SELECT 'adcap-impressions-ds' AS stream, arrived_at AT TIME ZONE 'UTC' AS arrived, batch_id,
         coalesce(octet_length(encode(impression_id)), 0) + coalesce(octet_length(encode(ad_id)), 0)
           + coalesce(octet_length(encode(occurred_at)), 0) AS bytes,
         occurred_at
  FROM ad_impressions
  UNION ALL
  SELECT 'adcap-clicks-ds', arrived_at AT TIME ZONE 'UTC', batch_id,
         coalesce(octet_length(encode(impression_id)), 0) + coalesce(octet_length(encode(click_id)), 0)
           + coalesce(octet_length(encode(ad_id)), 0) + coalesce(octet_length(encode(occurred_at)), 0),
         occurred_at
  FROM ad_clicks
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(occurred_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                 THEN TRY_CAST(replace(trim(occurred_at), 'T', ' ') AS TIMESTAMP) END AS occurred
  FROM raw
), per_minute AS (
  SELECT stream, date_trunc('minute', arrived) AS "at",
         count(*)::DOUBLE AS records, sum(bytes)::DOUBLE AS bytes, count(DISTINCT batch_id)::DOUBLE AS requests,
         max(epoch_us(arrived) - epoch_us(occurred)) / 1e6 AS freshness
  FROM timed GROUP BY 1, 2
), long AS (
  SELECT stream, "at", 'IncomingRecords' AS name, records AS value FROM per_minute
  UNION ALL SELECT stream, "at", 'IncomingBytes', bytes FROM per_minute
  UNION ALL SELECT stream, "at", 'PutRecordBatch.Requests', requests FROM per_minute
  UNION ALL SELECT stream, "at", 'DataFreshness', freshness FROM per_minute WHERE freshness IS NOT NULL
)
SELECT 'Ingest/Delivery' AS namespace, name, [{'name': 'DeliveryStreamName', 'value': stream}] AS dimensions, "at", value
FROM long
