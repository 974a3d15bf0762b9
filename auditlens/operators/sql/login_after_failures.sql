-- Sign-ins after repeated failures, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), c AS (
  SELECT dt, principal, ts, sourceIPAddress,
         errorCode IS NOT NULL OR coalesce(
           json_type(try_cast(responseElements AS JSON), '$.ConsoleLogin') = 'VARCHAR'
           AND json_extract_string(try_cast(responseElements AS JSON), '$.ConsoleLogin') = 'Failure', false) AS failed
  FROM e WHERE eventName = 'ConsoleLogin' AND ts IS NOT NULL AND principal IS NOT NULL
)
SELECT s.dt, s.ts AS login_time, s.principal, s.sourceIPAddress,
       (SELECT count(*) FROM c f WHERE f.failed AND f.principal = s.principal AND f.ts >= s.ts - INTERVAL 600 SECOND AND f.ts < s.ts) AS failures,
       (SELECT count(DISTINCT f.sourceIPAddress) FROM c f WHERE f.failed AND f.principal = s.principal AND f.ts >= s.ts - INTERVAL 600 SECOND AND f.ts < s.ts) AS failure_ips
FROM c s
WHERE NOT s.failed
  AND (SELECT count(*) FROM c f WHERE f.failed AND f.principal = s.principal AND f.ts >= s.ts - INTERVAL 600 SECOND AND f.ts < s.ts) >= 3
