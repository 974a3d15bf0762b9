-- Calls per principal, address and five-minute bucket, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT dt, principal, sourceIPAddress, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket_start,
       count(*) AS calls, count(DISTINCT eventName) AS distinct_apis, count(DISTINCT eventSource) AS distinct_services,
       count(*) FILTER (WHERE readOnly = 'true') AS read_calls, count(errorCode) AS errors
FROM e GROUP BY ALL
