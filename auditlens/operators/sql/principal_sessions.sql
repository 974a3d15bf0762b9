-- Sessions separated by more than 30 minutes of silence, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), r AS (
  SELECT principal, ts, eventName, sourceIPAddress, errorCode FROM e WHERE principal IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY principal ORDER BY ts) IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY principal ORDER BY ts)) > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM r
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY principal ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT principal, min(ts) AS session_start, max(ts) AS session_end, count(*) AS calls,
       count(DISTINCT eventName) AS distinct_apis, count(DISTINCT sourceIPAddress) AS distinct_ips, count(errorCode) AS errors
FROM s GROUP BY principal, sid
