-- Strict decoding: one JSON object; namespace/name strings, value a number, at a readable time; null = absent.
WITH parsed AS (
  SELECT batch_id, pos, record_id, data,
         CASE WHEN json_valid(data) AND json_type(data::JSON) = 'OBJECT' THEN data::JSON END AS j
  FROM metric_records
), typed AS (
  SELECT *, json_type(j, '$.namespace') AS t_ns, json_type(j, '$.name') AS t_nm,
         json_type(j, '$.value') AS t_val, json_type(j, '$.at') AS t_at,
         json_extract_string(j, '$.at') AS at_text
  FROM parsed WHERE j IS NOT NULL
), checked AS (
  SELECT *, CASE WHEN t_at = 'VARCHAR' AND regexp_full_match(at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                 THEN TRY_CAST(at_text AS TIMESTAMP) END AS at_ts
  FROM typed
)
SELECT batch_id, pos, record_id,
       CASE WHEN t_ns = 'VARCHAR' THEN json_extract_string(j, '$.namespace') END AS namespace,
       CASE WHEN t_nm = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       at_ts AS "at",
       CASE WHEN t_val IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
FROM checked
WHERE coalesce(t_ns, 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(t_nm, 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(t_val, 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
  AND (coalesce(t_at, 'NULL') = 'NULL' OR at_ts IS NOT NULL)
