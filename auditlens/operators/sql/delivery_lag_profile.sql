-- Delivery lag per region and day, written for DuckDB over the trail_events and log_deliveries views.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), f AS (
  SELECT log_key, min(delivered_at) AT TIME ZONE 'UTC' AS arrived FROM log_deliveries GROUP BY log_key
), r AS (
  SELECT e.region, e.dt, e.log_key, e.ts, f.arrived,
         CAST(trunc((epoch_us(f.arrived) - epoch_us(e.ts)) / 1000000) AS BIGINT) AS lag
  FROM e LEFT JOIN f USING (log_key)
), o AS (
  SELECT region, dt, log_key, max(ts) AS latest, any_value(arrived) AS arrived FROM r GROUP BY ALL
)
SELECT r.region, r.dt, count(*) AS rows, count(DISTINCT r.log_key) AS objects,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_lag, CAST(quantile_disc(lag, 0.95) AS BIGINT) AS p95_lag,
       max(lag) AS max_lag,
       (SELECT count(*) FROM o WHERE o.region = r.region AND o.dt = r.dt
          AND epoch_us(o.arrived) - epoch_us(o.latest) > 1200000000) AS late_objects
FROM r GROUP BY r.region, r.dt
