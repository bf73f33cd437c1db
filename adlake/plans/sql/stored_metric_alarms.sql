-- 60 s averages per rule; breaches among the period and the four before it, by time range.
WITH per AS (
  SELECT r.rule_id, date_trunc('minute', p."at" AT TIME ZONE 'UTC') AS "at", avg(p.value) AS value,
         any_value(r.threshold) AS threshold, any_value(r.datapoints_to_alarm) AS m
  FROM metric_points p JOIN alarm_rules r
    ON p.namespace = r.namespace AND p.name = r.name
   AND p.dimensions = [{'name': r.dimension_name, 'value': r.dimension_value}]
  GROUP BY 1, 2
)
SELECT a.rule_id, a."at", a.value,
       CAST((SELECT count(*) FROM per b WHERE b.rule_id = a.rule_id AND b.value > b.threshold
              AND b."at" BETWEEN a."at" - INTERVAL 4 MINUTE AND a."at") AS INTEGER) AS breaches,
       (SELECT count(*) FROM per b WHERE b.rule_id = a.rule_id AND b.value > b.threshold
              AND b."at" BETWEEN a."at" - INTERVAL 4 MINUTE AND a."at") >= a.m AS alarm
FROM per a
