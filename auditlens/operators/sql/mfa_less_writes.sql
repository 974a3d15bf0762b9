-- Write calls from sessions without MFA, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT dt, principal, eventSource, count(*) AS calls, count(DISTINCT eventName) AS apis,
       count(errorCode) AS failed, min(ts) AS first_call, max(ts) AS last_call
FROM e WHERE readOnly = 'false' AND userIdentity.sessionContext.attributes.mfaAuthenticated = 'false'
GROUP BY dt, principal, eventSource
