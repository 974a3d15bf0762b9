-- Principals starting to use a new client string, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), r AS (SELECT * FROM e WHERE principal IS NOT NULL AND userAgent IS NOT NULL),
p AS (SELECT principal, userAgent, min(dt) AS first_dt, count(*) AS calls FROM r GROUP BY ALL),
f AS (SELECT principal, min(dt) AS principal_first_dt FROM r GROUP BY ALL)
SELECT p.principal, p.userAgent, p.first_dt, f.principal_first_dt,
       (SELECT min(ts) FROM r WHERE r.principal = p.principal AND r.userAgent = p.userAgent AND r.dt = p.first_dt) AS first_time,
       p.calls
FROM p JOIN f USING (principal) WHERE p.first_dt > f.principal_first_dt
