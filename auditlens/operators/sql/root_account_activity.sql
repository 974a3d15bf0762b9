-- Calls made with the root identity, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT dt, ts AS event_time, eventSource, eventName, sourceIPAddress, userAgent, errorCode,
       userIdentity.sessionContext.attributes.mfaAuthenticated AS mfa, readOnly AS read_only
FROM e WHERE userIdentity.type = 'Root'
