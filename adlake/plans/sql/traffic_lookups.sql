-- Lookup requests answered against the stored daily traffic: 400 for a bad parameter, else a keyset page.
WITH req AS (
  SELECT request_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS today, ad_id, "start", "end", page, "limit"
  FROM lookup_requests
), parsed AS (
  SELECT request_id,
         lower(CASE
           WHEN regexp_full_match(ad_id, '(?i:urn:uuid:)[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN substr(ad_id, 10)
           WHEN regexp_full_match(ad_id, '\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}') THEN substr(ad_id, 2, 36)
           WHEN regexp_full_match(ad_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN ad_id
           WHEN regexp_full_match(ad_id, '[0-9a-fA-F]{32}')
             THEN substr(ad_id, 1, 8) || '-' || substr(ad_id, 9, 4) || '-' || substr(ad_id, 13, 4) || '-' || substr(ad_id, 17, 4) || '-' || substr(ad_id, 21, 12)
         END) AS ad,
         CASE WHEN "start" IS NULL THEN today WHEN regexp_full_match("start", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("start" AS DATE) END AS s,
         CASE WHEN "end" IS NULL THEN today WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("end" AS DATE) END AS e,
         page IS NULL OR (regexp_full_match(page, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(page AS DATE) IS NOT NULL) AS page_ok,
         CASE WHEN regexp_full_match(page, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(page AS DATE) END AS after,
         "limit" IS NULL OR (regexp_full_match("limit", '[+-]?[0-9]+') AND TRY_CAST("limit" AS BIGINT) IS NOT NULL) AS limit_ok,
         CASE WHEN regexp_full_match("limit", '[+-]?[0-9]+') THEN TRY_CAST("limit" AS BIGINT) END AS lim
  FROM req
), valid AS (
  SELECT * FROM parsed WHERE ad IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND page_ok AND limit_ok AND s <= e
), store AS (SELECT DISTINCT ad_id, day, impressions, clicks FROM traffic_store),
matched AS (
  SELECT v.request_id, v.lim, t.day, t.impressions, t.clicks,
         row_number() OVER (PARTITION BY v.request_id ORDER BY t.day) AS rn,
         count(*) OVER (PARTITION BY v.request_id) AS total
  FROM valid v JOIN store t
    ON t.ad_id = v.ad AND t.day BETWEEN strftime(v.s, '%Y-%m-%d') AND strftime(v.e, '%Y-%m-%d')
   AND (v.after IS NULL OR t.day > strftime(v.after, '%Y-%m-%d'))
), kept AS (
  SELECT * FROM matched WHERE lim IS NULL OR lim <= 0 OR rn <= lim
), pages AS (
  SELECT request_id, count(*) AS n, any_value(total) AS total, max(day) AS last_day,
         list({'day': day, 'impressions': impressions, 'clicks': clicks} ORDER BY day) AS days
  FROM kept GROUP BY request_id
)
SELECT r.request_id,
       CASE WHEN v.request_id IS NULL THEN 400 ELSE 200 END AS status,
       CASE WHEN v.request_id IS NOT NULL THEN coalesce(p.n, 0) END AS count,
       CASE WHEN v.request_id IS NOT NULL THEN CASE WHEN coalesce(p.total, 0) > coalesce(p.n, 0) THEN p.last_day ELSE '' END END AS next,
       CASE WHEN v.request_id IS NOT NULL THEN coalesce(p.days, []) END AS days
FROM parsed r LEFT JOIN valid v ON v.request_id = r.request_id LEFT JOIN pages p ON p.request_id = r.request_id
