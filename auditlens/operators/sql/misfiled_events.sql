-- Events filed under another day than their call date, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT eventId, eventTime, strftime(ts, '%Y/%m/%d') AS event_date, dt, region, log_key,
       CAST(strptime(dt, '%Y/%m/%d')::DATE - CAST(ts AS DATE) AS BIGINT) AS days_off
FROM e WHERE ts IS NOT NULL AND strftime(ts, '%Y/%m/%d') <> dt
