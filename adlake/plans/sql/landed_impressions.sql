SELECT impression_id, ad_id, occurred_at,
       strftime(arrived_at AT TIME ZONE 'UTC', '%Y') AS partition_0,
       strftime(arrived_at AT TIME ZONE 'UTC', '%m') AS partition_1,
       strftime(arrived_at AT TIME ZONE 'UTC', '%d') AS partition_2,
       strftime(arrived_at AT TIME ZONE 'UTC', '%H') AS partition_3
FROM ad_impressions
