-- One row per delivery batch: how many metrics were published, and the answer to each record in input order.
WITH parsed AS (
  SELECT batch_id, pos, record_id,
         CASE WHEN json_valid(data) AND json_type(data::JSON) = 'OBJECT' THEN data::JSON END AS j
  FROM metric_records
), typed AS (
  SELECT *, json_type(j, '$.namespace') AS t_ns, json_type(j, '$.name') AS t_nm,
         json_type(j, '$.value') AS t_val, json_type(j, '$.at') AS t_at, json_extract_string(j, '$.at') AS at_text
  FROM parsed
), flagged AS (
  SELECT batch_id, pos, record_id,
         NOT coalesce(j IS NOT NULL
           AND coalesce(t_ns, 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(t_nm, 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(t_val, 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
           AND (coalesce(t_at, 'NULL') = 'NULL'
                OR (t_at = 'VARCHAR' AND regexp_full_match(at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    AND TRY_CAST(at_text AS TIMESTAMP) IS NOT NULL)), false) AS dropped
  FROM typed
)
SELECT f.batch_id, count(*) FILTER (WHERE NOT f.dropped) AS published,
       list({'record_id': f.record_id, 'result': CASE WHEN f.dropped THEN 'Ok' ELSE coalesce(o.result, '') END} ORDER BY f.pos) AS answers
FROM flagged f LEFT JOIN publish_outcomes o ON o.batch_id = f.batch_id AND o.record_id = f.record_id
GROUP BY f.batch_id
