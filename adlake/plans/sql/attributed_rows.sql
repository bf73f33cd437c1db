SELECT ad_id, impression_at, click_at FROM advertising_rows
