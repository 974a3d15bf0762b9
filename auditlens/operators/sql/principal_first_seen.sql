-- First and last time each principal used each address, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT principal, sourceIPAddress, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS calls,
       count(DISTINCT dt) AS days, arg_min(eventName, (ts, eventId, eventName)) AS first_event
FROM e WHERE principal IS NOT NULL AND sourceIPAddress IS NOT NULL AND ts IS NOT NULL
GROUP BY principal, sourceIPAddress
