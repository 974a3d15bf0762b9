-- Repeated event records, written for DuckDB over the trail_events view.
SELECT eventId, count(*) AS copies, count(DISTINCT log_key) AS objects, count(DISTINCT dt) AS days,
       count(DISTINCT (eventVersion, userIdentity, eventTime, eventSource, eventName, awsRegion, sourceIPAddress,
         userAgent, errorCode, errorMessage, requestParameters, responseElements, additionalEventData, requestId,
         readOnly, resources, eventType, apiVersion, recipientAccountId, serviceEventDetails, sharedEventID,
         vpcEndpointId, tlsDetails, region)) AS variants
FROM trail_events GROUP BY eventId HAVING count(*) > 1
