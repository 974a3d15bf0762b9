-- Bursts of permission denials, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
)
SELECT dt, principal, sourceIPAddress, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket_start,
       count(*) AS denied, count(DISTINCT eventName) AS distinct_apis, count(DISTINCT eventSource) AS distinct_services,
       array_to_string(list_sort(list(DISTINCT eventName)), ', ') AS apis
FROM e WHERE errorCode IN ('AccessDenied', 'UnauthorizedOperation') AND ts IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
