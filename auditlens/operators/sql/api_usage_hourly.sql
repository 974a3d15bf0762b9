-- Calls per API and UTC hour, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hour, eventSource, eventName,
       count(*) AS calls, count(errorCode) AS errors, count(DISTINCT principal) AS principals
FROM e WHERE ts IS NOT NULL GROUP BY ALL
