SELECT impression_id, click_id, ad_id, occurred_at, year, month FROM lake_clicks
