-- Rows and objects per region and day of the compacted table, written for DuckDB over trail_events and log_bodies.
WITH b AS (
  SELECT log_key, try_cast(body AS JSON) AS j FROM log_bodies
), raw AS (
  SELECT regexp_extract(log_key, '/CloudTrail/([^/]+)/(\d{4}/\d{2}/\d{2})/', 1) AS region,
         regexp_extract(log_key, '/CloudTrail/([^/]+)/(\d{4}/\d{2}/\d{2})/', 2) AS dt,
         log_key, CAST(json_array_length(j, '$.Records') AS BIGINT) AS n
  FROM b WHERE json_type(j, '$.Records') = 'ARRAY'
), u AS (
  SELECT region, dt, log_key, 1 AS n FROM trail_events
  UNION ALL
  SELECT region, dt, log_key, n FROM raw WHERE n > 0
)
SELECT region, dt, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT log_key) AS objects FROM u GROUP BY region, dt
