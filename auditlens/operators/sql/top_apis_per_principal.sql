-- Each principal's five most-called APIs, written for DuckDB over the trail_events view.
WITH e AS (
  SELECT *,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM trail_events
), c AS (
  SELECT principal, eventName, count(*) AS calls FROM e WHERE principal IS NOT NULL GROUP BY ALL
)
SELECT principal, CAST(rank AS BIGINT) AS rank, eventName, calls FROM (
  SELECT *, row_number() OVER (PARTITION BY principal ORDER BY calls DESC, eventName COLLATE "binary" ASC) AS rank FROM c
) WHERE rank <= 5
