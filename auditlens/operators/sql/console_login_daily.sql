-- Console sign-ins per principal and day, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
), c AS (
  SELECT dt, principal, ts, sourceIPAddress,
         errorCode IS NOT NULL OR coalesce(
           json_type(try_cast(responseElements AS JSON), '$.ConsoleLogin') = 'VARCHAR'
           AND json_extract_string(try_cast(responseElements AS JSON), '$.ConsoleLogin') = 'Failure', false) AS failed,
         CASE WHEN json_type(try_cast(additionalEventData AS JSON), '$.MFAUsed') = 'VARCHAR'
              THEN json_extract_string(try_cast(additionalEventData AS JSON), '$.MFAUsed') END AS console_mfa
  FROM e WHERE eventName = 'ConsoleLogin'
)
SELECT dt, principal, count(*) AS logins, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE NOT failed AND (console_mfa IS NULL OR console_mfa = 'No')) AS succeeded_without_mfa,
       count(DISTINCT sourceIPAddress) AS distinct_ips, min(ts) AS first_login, max(ts) AS last_login
FROM c GROUP BY dt, principal
