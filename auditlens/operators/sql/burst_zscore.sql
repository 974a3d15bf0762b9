-- Buckets far above the principal's past week, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), b AS (
  SELECT dt, day, principal, sourceIPAddress, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket_start,
         count(DISTINCT eventName) AS distinct_apis
  FROM e GROUP BY ALL
), bb AS (SELECT * FROM b WHERE principal IS NOT NULL AND bucket_start IS NOT NULL),
s AS (
  SELECT x.dt, x.principal, x.sourceIPAddress, x.bucket_start, x.distinct_apis,
         count(h.distinct_apis) AS history_buckets, avg(h.distinct_apis) AS hist_mean, stddev_pop(h.distinct_apis) AS hist_std
  FROM bb x JOIN bb h ON h.principal = x.principal AND h.day BETWEEN x.day - 7 AND x.day - 1
  GROUP BY x.dt, x.principal, x.sourceIPAddress, x.bucket_start, x.distinct_apis
)
SELECT dt, principal, sourceIPAddress, bucket_start, distinct_apis, history_buckets, hist_mean, hist_std,
       CASE WHEN hist_std <> 0 THEN (distinct_apis - hist_mean) / hist_std END AS z
FROM s
WHERE history_buckets >= 20
  AND ((hist_std <> 0 AND (distinct_apis - hist_mean) / hist_std > 3) OR (hist_std = 0 AND distinct_apis > hist_mean))
