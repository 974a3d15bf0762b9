-- Identity fields carried per identity type and day, written for DuckDB over the trail_events view.
SELECT dt, userIdentity.type AS identity_type, count(*) AS rows,
       count(*) FILTER (WHERE userIdentity IS NULL) AS null_identity,
       count(userIdentity.userName) AS with_user_name, count(userIdentity.arn) AS with_arn,
       count(userIdentity.invokedBy) AS with_invoked_by, count(userIdentity.accessKeyId) AS with_access_key,
       count(userIdentity.sessionContext.sessionIssuer) AS with_session_issuer
FROM trail_events GROUP BY ALL
