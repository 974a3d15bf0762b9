-- One kept copy per event id, written for DuckDB over the trail_events and log_deliveries views.
WITH f AS (SELECT log_key, min(delivered_at) AS arrived FROM log_deliveries GROUP BY log_key),
r AS (SELECT t.eventId, t.log_key, t.dt, f.arrived FROM trail_events t LEFT JOIN f USING (log_key))
SELECT eventId,
       arg_min(log_key, (arrived IS NULL, arrived, log_key)) AS log_key,
       arg_min(dt, (arrived IS NULL, arrived, log_key)) AS dt,
       count(*) AS copies, count(DISTINCT log_key) AS objects
FROM r GROUP BY eventId
