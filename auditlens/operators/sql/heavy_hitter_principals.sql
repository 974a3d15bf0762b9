-- Principals making at least one percent of a day's calls, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), p AS (SELECT dt, principal, count(*) AS est_calls FROM e GROUP BY ALL),
t AS (SELECT dt, sum(est_calls) AS day_rows FROM p GROUP BY dt)
SELECT p.dt, p.principal, p.est_calls, CAST(t.day_rows AS BIGINT) AS day_rows
FROM p JOIN t USING (dt) WHERE p.principal IS NOT NULL AND p.est_calls >= 0.01 * t.day_rows
