-- Roles reachable from each user through observed assumptions, written for DuckDB over the trail_events view.
WITH RECURSIVE e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), a AS (
  SELECT DISTINCT
         CASE WHEN userIdentity.type = 'IAMUser' THEN 'user' WHEN userIdentity.type = 'AssumedRole' THEN 'role' END AS kind,
         CASE WHEN userIdentity.type = 'IAMUser' THEN userIdentity.userName
              WHEN userIdentity.type = 'AssumedRole' THEN userIdentity.sessionContext.sessionIssuer.userName END AS src,
         regexp_extract(CASE WHEN json_type(rp, '$.roleArn') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.roleArn') END, '[^/]*$') AS dst
  FROM e WHERE eventName = 'AssumeRole' AND eventSource = 'sts.amazonaws.com' AND errorCode IS NULL
), ed AS (SELECT * FROM a WHERE kind IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL),
paths AS (
  SELECT src AS origin_user, dst AS role_name, 1 AS hops FROM ed WHERE kind = 'user'
  UNION
  SELECT p.origin_user, ed.dst, p.hops + 1 FROM paths p JOIN ed ON ed.kind = 'role' AND ed.src = p.role_name
  WHERE p.hops < 64
)
SELECT origin_user, role_name, CAST(min(hops) AS BIGINT) AS hops FROM paths GROUP BY ALL
