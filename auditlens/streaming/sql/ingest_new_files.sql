-- Final state of ingesting every notified object once, written for DuckDB over log_deliveries, trail_events and log_bodies.
WITH b AS (
  SELECT log_key, try_cast(body AS JSON) AS j FROM log_bodies
), raw AS (
  SELECT log_key, CAST(json_array_length(j, '$.Records') AS BIGINT) AS n FROM b WHERE json_type(j, '$.Records') = 'ARRAY'
), recs AS (
  SELECT log_key, sum(n) AS n FROM (
    SELECT log_key, 1 AS n FROM trail_events UNION ALL SELECT log_key, n FROM raw
  ) GROUP BY log_key
)
SELECT d.log_key,
       arg_min(d.region, d.delivered_at) AS region,
       arg_min(d.dt, d.delivered_at) AS dt,
       min(d.delivered_at) AS first_delivered_at,
       count(*) AS notifications,
       CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS records
FROM log_deliveries d LEFT JOIN recs r USING (log_key)
GROUP BY d.log_key
