-- Failed calls per day, service and error code, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT dt, eventSource, errorCode, count(*) AS rows, count(DISTINCT principal) AS principals,
       count(DISTINCT eventName) AS apis,
       count(*) / (SELECT count(*) FROM e AS a WHERE a.dt = e.dt AND a.eventSource IS NOT DISTINCT FROM e.eventSource) AS share
FROM e WHERE errorCode IS NOT NULL GROUP BY dt, eventSource, errorCode
