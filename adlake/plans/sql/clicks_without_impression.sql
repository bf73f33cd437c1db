-- Clicks without an impression of the same ad and ID, with the first reason that holds.
WITH folded AS (
  SELECT DISTINCT translate(ad_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ad,
         translate(impression_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id
  FROM lake_impressions
)
SELECT c.impression_id, c.click_id, c.ad_id, c.occurred_at,
       CASE WHEN (translate(c.ad_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                  translate(c.impression_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) IN (SELECT (ad, id) FROM folded WHERE id IS NOT NULL AND ad IS NOT NULL) THEN 'case'
            WHEN translate(c.impression_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (SELECT id FROM folded WHERE id IS NOT NULL) THEN 'other_ad'
            ELSE 'unknown' END AS reason
FROM lake_clicks c
WHERE NOT EXISTS (SELECT 1 FROM lake_impressions i WHERE i.ad_id = c.ad_id AND i.impression_id = c.impression_id)
