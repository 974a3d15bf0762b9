-- Addresses shared by several principals on a day, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT dt, sourceIPAddress, count(DISTINCT principal) AS principals, count(*) AS calls, count(errorCode) AS errors
FROM e WHERE sourceIPAddress IS NOT NULL AND principal IS NOT NULL
GROUP BY dt, sourceIPAddress HAVING count(DISTINCT principal) >= 2
