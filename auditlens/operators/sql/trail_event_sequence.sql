-- Previous and next trail-control call on each trail across days, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), k AS (
  SELECT dt, eventId, ts AS event_time, eventName, userIdentity.userName AS actor,
         CASE WHEN json_type(rp, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.name') END AS trail_name
  FROM e
  WHERE eventSource = 'cloudtrail.amazonaws.com'
    AND eventName IN ('StopLogging', 'StartLogging', 'DeleteTrail', 'UpdateTrail', 'PutEventSelectors', 'RemoveTags')
    AND userIdentity.invokedBy IS NULL
), s AS (
  SELECT *,
         lag(eventName) OVER w AS prev_event, lag(event_time) OVER w AS prev_time,
         lead(eventName) OVER w AS next_event, lead(event_time) OVER w AS next_time
  FROM k WINDOW w AS (PARTITION BY trail_name ORDER BY event_time ASC NULLS LAST, eventId ASC NULLS LAST)
)
SELECT dt, event_time, eventName, trail_name, prev_event, prev_time, next_event, next_time,
       CAST(trunc((epoch_us(event_time) - epoch_us(prev_time)) / 1000000) AS BIGINT) AS seconds_since_prev,
       CAST(trunc((epoch_us(next_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS seconds_until_next
FROM s
