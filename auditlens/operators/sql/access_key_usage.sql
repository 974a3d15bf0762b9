-- Use of each access key, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
)
SELECT userIdentity.accessKeyId AS accessKeyId,
       CASE WHEN starts_with(userIdentity.accessKeyId, 'AKIA') THEN 'long-term'
            WHEN starts_with(userIdentity.accessKeyId, 'ASIA') THEN 'temporary' ELSE 'other' END AS key_kind,
       min(ts) AS first_used, max(ts) AS last_used, count(*) AS calls, count(DISTINCT principal) AS principals,
       count(DISTINCT sourceIPAddress) AS distinct_ips, count(errorCode) AS errors, count(DISTINCT dt) AS days
FROM e WHERE userIdentity.accessKeyId IS NOT NULL GROUP BY ALL
