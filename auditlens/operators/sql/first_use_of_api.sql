-- First use of an API by an established principal, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), d AS (
  SELECT dt, day, principal, eventSource, eventName, min(ts) AS first_time, count(*) AS calls
  FROM e WHERE principal IS NOT NULL GROUP BY ALL
), pdays AS (SELECT DISTINCT principal, day FROM d)
SELECT d.dt, d.principal, d.eventSource, d.eventName, d.first_time, d.calls,
       (SELECT count(*) FROM pdays h WHERE h.principal = d.principal AND h.day BETWEEN d.day - 7 AND d.day - 1) AS history_days
FROM d
WHERE (SELECT count(*) FROM pdays h WHERE h.principal = d.principal AND h.day BETWEEN d.day - 7 AND d.day - 1) >= 3
  AND NOT EXISTS (SELECT 1 FROM d h WHERE h.principal = d.principal AND h.eventSource = d.eventSource
                  AND h.eventName = d.eventName AND h.day BETWEEN d.day - 7 AND d.day - 1)
