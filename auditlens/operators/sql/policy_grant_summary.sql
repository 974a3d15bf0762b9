-- Daily permission grants per lower-cased policy ARN, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT dt, errorCode, coalesce(userIdentity.userName, userIdentity.arn) AS actor,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp
  FROM trail_events
  WHERE eventSource = 'iam.amazonaws.com'
    AND eventName IN ('AttachUserPolicy', 'AttachRolePolicy', 'AttachGroupPolicy', 'PutUserPolicy', 'PutRolePolicy',
                      'PutGroupPolicy', 'AddUserToGroup', 'UpdateAssumeRolePolicy')
), g AS (
  SELECT dt, errorCode, actor,
         lower(CASE WHEN json_type(rp, '$.policyArn') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.policyArn') END) AS policy,
         coalesce(
           CASE WHEN json_type(rp, '$.userName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.userName') END,
           CASE WHEN json_type(rp, '$.roleName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.roleName') END,
           CASE WHEN json_type(rp, '$.groupName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.groupName') END) AS target
  FROM e
)
SELECT dt, policy, count(*) AS grants, count(DISTINCT target) AS targets, count(DISTINCT actor) AS actors,
       count(errorCode) AS failed,
       coalesce(regexp_extract(policy, '[^/]*$') IN ('administratoraccess', 'poweruseraccess', 'iamfullaccess'), false) AS privileged
FROM g GROUP BY dt, policy
