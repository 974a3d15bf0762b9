-- Each principal's daily activity, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT dt, principal, count(*) AS calls,
       count(*) FILTER (WHERE readOnly = 'true') AS read_calls,
       count(*) FILTER (WHERE readOnly = 'false') AS write_calls,
       count(errorCode) AS errors, count(DISTINCT eventName) AS distinct_apis,
       count(DISTINCT eventSource) AS distinct_services, count(DISTINCT sourceIPAddress) AS distinct_ips,
       min(ts) AS first_call, max(ts) AS last_call
FROM e GROUP BY dt, principal
