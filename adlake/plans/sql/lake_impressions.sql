SELECT impression_id, ad_id, occurred_at, year, month FROM lake_impressions
