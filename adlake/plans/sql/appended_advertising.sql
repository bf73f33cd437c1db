-- Every attributed row once per impression month the job ran for.
SELECT a.ad_id, a.impression_at, a.click_at, m.year, m.month
FROM advertising_rows a CROSS JOIN (SELECT DISTINCT year, month FROM advertising_table) m
