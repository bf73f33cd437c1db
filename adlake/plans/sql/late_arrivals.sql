SELECT impression_id, ad_id, occurred_at, year, month,
       CAST(year(occurred_at) AS INTEGER) AS event_year, CAST(month(occurred_at) AS INTEGER) AS event_month
FROM lake_impressions
WHERE occurred_at IS NOT NULL AND (year <> year(occurred_at) OR month <> month(occurred_at))
