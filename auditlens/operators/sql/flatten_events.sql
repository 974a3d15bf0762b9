-- Typed flat view of trail records, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT' THEN try_cast(requestParameters AS JSON) END AS rp,
         CASE WHEN json_type(try_cast(additionalEventData AS JSON)) = 'OBJECT' THEN try_cast(additionalEventData AS JSON) END AS ad
  FROM trail_events
)
SELECT eventId, dt, region, CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time, eventSource, eventName,
       coalesce(userIdentity.userName, userIdentity.arn) AS principal, userIdentity.type AS principal_type,
       userIdentity.invokedBy AS invoked_by, userIdentity.sessionContext.attributes.mfaAuthenticated AS mfa,
       sourceIPAddress,
       CASE readOnly WHEN 'true' THEN true WHEN 'false' THEN false END AS read_only,
       errorCode,
       CASE WHEN json_type(rp, '$.userName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.userName') END AS user_name, CASE WHEN json_type(rp, '$.roleName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.roleName') END AS role_name, CASE WHEN json_type(rp, '$.groupName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.groupName') END AS group_name,
       CASE WHEN json_type(rp, '$.policyArn') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.policyArn') END AS policy_arn, CASE WHEN json_type(rp, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.name') END AS trail_name, CASE WHEN json_type(rp, '$.bucketName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(rp, '$.bucketName') END AS bucket_name,
       CASE WHEN json_type(ad, '$.MFAUsed') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ad, '$.MFAUsed') END AS console_mfa
FROM e
