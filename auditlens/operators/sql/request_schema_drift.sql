-- Top-level request keys each API sends, written for DuckDB over the trail_events view.
WITH r AS (
  SELECT eventSource, eventName, dt,
         CASE WHEN json_type(try_cast(requestParameters AS JSON)) = 'OBJECT'
              THEN list_distinct(json_keys(try_cast(requestParameters AS JSON))) ELSE [NULL] END AS ks
  FROM trail_events WHERE requestParameters IS NOT NULL
), k AS (SELECT eventSource, eventName, dt, unnest(ks) AS json_key FROM r)
SELECT eventSource, eventName, json_key, count(*) AS rows, count(DISTINCT dt) AS days, min(dt) AS first_dt, max(dt) AS last_dt
FROM k GROUP BY ALL
