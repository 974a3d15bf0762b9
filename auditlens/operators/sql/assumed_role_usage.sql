-- Daily use of each assumed role, written for DuckDB over the trail_events view.
SELECT dt, userIdentity.sessionContext.sessionIssuer.userName AS role,
       count(DISTINCT userIdentity.accessKeyId) AS sessions, count(*) AS calls,
       count(DISTINCT sourceIPAddress) AS distinct_ips, count(errorCode) AS errors,
       count(*) FILTER (WHERE readOnly = 'false') AS write_calls
FROM trail_events WHERE userIdentity.type = 'AssumedRole' GROUP BY ALL
