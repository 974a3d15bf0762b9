-- Final state of the delivery monitor, written for DuckDB over log_deliveries and trail_events.
WITH f AS (
  SELECT log_key, arg_min(region, delivered_at) AS region, min(delivered_at) AT TIME ZONE 'UTC' AS arrived
  FROM log_deliveries GROUP BY log_key
), k AS (
  SELECT log_key, count(*) AS records, max(ts) AS latest
  FROM (
    SELECT log_key,
           CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
    FROM trail_events
  ) GROUP BY log_key
)
SELECT f.region, make_timestamp((epoch_us(f.arrived) // 300000000) * 300000000) AS arrival_bucket,
       count(*) AS objects, CAST(sum(k.records) AS BIGINT) AS records,
       max(CAST(trunc((epoch_us(f.arrived) - epoch_us(k.latest)) / 1000000) AS BIGINT)) AS max_lag
FROM f JOIN k USING (log_key)
GROUP BY f.region, arrival_bucket
