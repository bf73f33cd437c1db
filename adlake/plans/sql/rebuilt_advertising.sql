SELECT ad_id, impression_at, click_at, year, month FROM advertising_table
