-- Each created user's timeline, written for DuckDB over the trail_events view.
WITH e AS (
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
  SELECT user_name, min(ts) AS created_time, arg_min(creator, (ts, creator)) AS creator
  FROM i WHERE eventName = 'CreateUser' AND user_name IS NOT NULL GROUP BY user_name
)
SELECT c.user_name, c.created_time, c.creator,
       (SELECT min(ts) FROM i WHERE i.user_name = c.user_name AND i.eventName = 'CreateAccessKey' AND i.ts >= c.created_time) AS first_key_time,
       (SELECT min(ts) FROM i WHERE i.user_name = c.user_name AND i.eventName IN ('AttachUserPolicy', 'PutUserPolicy', 'AddUserToGroup') AND i.ts >= c.created_time) AS first_grant_time,
       (SELECT min(ts) FROM i WHERE i.user_name = c.user_name AND i.eventName = 'DeleteUser' AND i.ts >= c.created_time) AS deleted_time,
       CAST(trunc((epoch_us((SELECT min(ts) FROM i WHERE i.user_name = c.user_name AND i.eventName = 'DeleteUser' AND i.ts >= c.created_time)) - epoch_us(c.created_time)) / 1000000) AS BIGINT) AS lifetime_seconds
FROM c
