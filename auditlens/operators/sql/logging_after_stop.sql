-- Events still recorded after each logging stop, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), k AS (
  SELECT dt, eventId, ts AS event_time, eventName, CASE WHEN json_type(rp, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.name') END AS trail_name
  FROM e
  WHERE eventSource = 'cloudtrail.amazonaws.com'
    AND eventName IN ('StopLogging', 'StartLogging', 'DeleteTrail', 'UpdateTrail', 'PutEventSelectors', 'RemoveTags')
    AND userIdentity.invokedBy IS NULL
), n AS (
  SELECT *, lead(event_time) OVER (PARTITION BY dt, trail_name ORDER BY event_time ASC NULLS LAST, eventId ASC NULLS LAST) AS next_time
  FROM k
), s AS (
  SELECT dt, trail_name, event_time AS stop_time, coalesce(next_time, event_time + INTERVAL 3600 SECOND) AS window_end
  FROM n WHERE eventName = 'StopLogging' AND event_time IS NOT NULL
)
SELECT s.dt, s.trail_name, s.stop_time, s.window_end,
       (SELECT count(*) FROM e WHERE e.ts > s.stop_time AND e.ts <= s.window_end) AS events_after,
       (SELECT max(ts) FROM e WHERE e.ts > s.stop_time AND e.ts <= s.window_end) AS last_event_time,
       CAST(trunc((epoch_us((SELECT max(ts) FROM e WHERE e.ts > s.stop_time AND e.ts <= s.window_end)) - epoch_us(s.stop_time)) / 1000000) AS BIGINT) AS seconds_recorded_after
FROM s
