-- Calls made by services on the account's behalf, written for DuckDB over the trail_events view.
SELECT dt, userIdentity.invokedBy AS invoked_by, eventSource, eventName, count(*) AS calls,
       count(errorCode) AS errors, count(*) FILTER (WHERE userIdentity.type = 'AWSService') AS service_type_rows
FROM trail_events WHERE userIdentity.invokedBy IS NOT NULL GROUP BY ALL
