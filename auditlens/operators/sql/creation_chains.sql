-- Who created whom, followed to the original creator, written for DuckDB over the trail_events view.
WITH RECURSIVE e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), i AS (
  SELECT eventName, ts, CASE WHEN json_type(rp, '$.userName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.userName') END AS user_name, principal AS creator
  FROM e WHERE eventSource = 'iam.amazonaws.com' AND errorCode IS NULL AND ts IS NOT NULL
), c AS (
  SELECT user_name, arg_min(creator, (ts, creator)) AS creator
  FROM i WHERE eventName = 'CreateUser' AND user_name IS NOT NULL GROUP BY user_name
), walk AS (
  SELECT user_name AS start, creator AS cur, 1 AS depth, [user_name] AS seen FROM c
  UNION ALL
  SELECT w.start, c.creator, w.depth + 1, list_append(w.seen, c.user_name)
  FROM walk w JOIN c ON c.user_name = w.cur
  WHERE NOT list_contains(w.seen, c.user_name)
), last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
)
SELECT c.user_name, c.creator,
       CASE WHEN l.cur IS NULL OR l.cur NOT IN (SELECT user_name FROM c) THEN l.cur END AS root,
       CASE WHEN l.cur IS NULL OR l.cur NOT IN (SELECT user_name FROM c) THEN CAST(l.depth AS BIGINT) END AS depth
FROM c JOIN last l ON l.start = c.user_name
