-- Weakening history of each storage bucket, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
), w AS (
  SELECT ts, errorCode, sourceIPAddress, CASE WHEN json_type(rp, '$.bucketName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.bucketName') END AS bucket_name,
         CASE eventName
           WHEN 'DeleteBucketPublicAccessBlock' THEN 'CRITICAL' WHEN 'PutBucketPublicAccessBlock' THEN 'HIGH'
           WHEN 'PutBucketPolicy' THEN 'HIGH' WHEN 'DeleteBucketPolicy' THEN 'HIGH' WHEN 'PutBucketAcl' THEN 'MEDIUM'
           WHEN 'DeleteBucketEncryption' THEN 'HIGH' WHEN 'PutBucketLogging' THEN 'MEDIUM' WHEN 'DeleteBucketLifecycle' THEN 'LOW' END AS lvl
  FROM e WHERE eventSource = 's3.amazonaws.com'
    AND eventName IN ('DeleteBucketPublicAccessBlock', 'PutBucketPublicAccessBlock', 'PutBucketPolicy', 'DeleteBucketPolicy',
                      'PutBucketAcl', 'DeleteBucketEncryption', 'PutBucketLogging', 'DeleteBucketLifecycle')
)
SELECT bucket_name, count(*) AS changes, count(errorCode) AS failed,
       count(*) FILTER (WHERE lvl = 'CRITICAL') AS critical, count(*) FILTER (WHERE lvl = 'HIGH') AS high,
       count(*) FILTER (WHERE lvl = 'MEDIUM') AS medium, count(*) FILTER (WHERE lvl = 'LOW') AS low,
       count(DISTINCT sourceIPAddress) AS addresses, min(ts) AS first_change, max(ts) AS last_change
FROM w WHERE bucket_name IS NOT NULL GROUP BY bucket_name
