-- Daily data-quality defects per region, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), d AS (
  SELECT region, dt, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (principal, ts, day, rp) FROM e) GROUP BY ALL
)
SELECT e.region, e.dt, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE userIdentity IS NULL OR userIdentity.type IS NULL) AS null_identity,
       count(*) FILTER (WHERE sourceIPAddress IS NULL) AS null_source_ip,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) - count(DISTINCT eventId) AS repeated_ids,
       count(*) FILTER (WHERE ts IS NOT NULL AND strftime(ts, '%Y/%m/%d') <> e.dt) AS misfiled,
       count(*) FILTER (WHERE requestParameters IS NOT NULL AND try_cast(requestParameters AS JSON) IS NULL) AS bad_json
FROM e JOIN d ON d.region IS NOT DISTINCT FROM e.region AND d.dt = e.dt
GROUP BY e.region, e.dt
