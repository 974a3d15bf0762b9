-- Calls per day and serving region, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT dt, awsRegion, count(*) AS calls, count(DISTINCT principal) AS principals,
       count(*) FILTER (WHERE readOnly = 'false') AS write_calls, count(errorCode) AS errors,
       count(DISTINCT eventSource) AS services
FROM e GROUP BY dt, awsRegion
