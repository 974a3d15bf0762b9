-- Background pollers, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), r AS (
  SELECT dt, principal, eventSource, eventName, ts FROM e WHERE readOnly = 'true' AND ts IS NOT NULL AND principal IS NOT NULL
), c AS (
  SELECT dt, principal, eventSource, eventName, count(*) AS calls, count(DISTINCT ts) AS distinct_times FROM r GROUP BY ALL
), d AS (
  SELECT DISTINCT dt, principal, eventSource, eventName, ts FROM r
), gaps AS (
  SELECT dt, principal, eventSource, eventName,
         CAST(trunc((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY dt, principal, eventSource, eventName ORDER BY ts))) / 1000000) AS BIGINT) AS gap
  FROM d
), m AS (
  SELECT dt, principal, eventSource, eventName, quantile_disc(gap, 0.5) AS median_gap FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
)
SELECT c.dt, c.principal, c.eventSource, c.eventName, c.calls, CAST(m.median_gap AS BIGINT) AS median_gap, c.distinct_times
FROM c JOIN m USING (dt, principal, eventSource, eventName)
WHERE c.calls >= 10 AND m.median_gap <= 120
