-- Fields seen per kind across object events: their JSON kinds, nullability and frequency.
WITH parsed AS (
  SELECT request_id, kind, CASE WHEN coalesce(json_valid(body), false) THEN body::JSON END AS j
  FROM capture_requests
), arrays AS (
  SELECT request_id, kind, j, json_array_length(j, '$.' || kind) AS n
  FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.' || kind) = 'ARRAY'
), objects AS (
  SELECT kind, e FROM (
    SELECT kind, json_extract(j, '$.' || kind || '[' || pos || ']') AS e
    FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS pos FROM arrays)
  ) WHERE json_type(e) = 'OBJECT'
), per_kind AS (SELECT kind, count(*) AS n FROM objects GROUP BY kind),
entries AS (
  SELECT kind, field,
         CASE json_type(e, '$."' || field || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS t
  FROM (SELECT kind, e, unnest(json_keys(e)) AS field FROM objects)
)
SELECT x.kind, x.field,
       coalesce(list_sort(list(DISTINCT t) FILTER (WHERE t <> 'null')), []::VARCHAR[]) AS json_types,
       count(*) < any_value(p.n) OR count(*) FILTER (WHERE t = 'null') > 0 AS nullable,
       count(*) AS events_with_field
FROM entries x JOIN per_kind p ON p.kind = x.kind
GROUP BY x.kind, x.field
