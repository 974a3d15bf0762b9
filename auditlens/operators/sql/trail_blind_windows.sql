-- Blind window of every logging stop, written for DuckDB over the trail_events view.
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
), stops AS (
  SELECT * FROM k WHERE eventName = 'StopLogging' AND event_time IS NOT NULL AND trail_name IS NOT NULL
), ends AS (
  SELECT s.trail_name, s.event_time AS stop_time, s.actor, s.eventId AS stop_id,
         e2.eventName AS end_event, e2.event_time AS end_time,
         row_number() OVER (PARTITION BY s.trail_name, s.event_time, s.eventId, s.actor ORDER BY e2.event_time, e2.eventId) AS rn
  FROM stops s JOIN k e2 ON e2.trail_name = s.trail_name AND e2.event_time > s.event_time
       AND e2.eventName IN ('StartLogging', 'DeleteTrail')
)
SELECT s.trail_name, s.event_time AS stop_time, s.actor, x.end_event, x.end_time,
       CAST(trunc((epoch_us(x.end_time) - epoch_us(s.event_time)) / 1000000) AS BIGINT) AS blind_seconds
FROM stops s LEFT JOIN (SELECT DISTINCT trail_name, stop_time, stop_id, actor, end_event, end_time FROM ends WHERE rn = 1) x
  ON x.trail_name = s.trail_name AND x.stop_time = s.event_time AND x.stop_id = s.eventId
     AND x.actor IS NOT DISTINCT FROM s.actor
