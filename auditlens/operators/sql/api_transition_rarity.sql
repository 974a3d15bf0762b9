-- Rarity of each call's step from the previous API against earlier days, written for DuckDB over trail_events.
WITH e AS (
  SELECT dt, eventId, eventName,
         coalesce(userIdentity.userName, userIdentity.arn) AS principal,
         CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts,
         CAST(strptime(dt, '%Y/%m/%d') AS DATE) AS day
  FROM trail_events
), c AS (
  SELECT *, lag(eventName) OVER (PARTITION BY principal ORDER BY ts, eventId, eventName) AS prev
  FROM e WHERE principal IS NOT NULL AND ts IS NOT NULL
), calls AS (
  SELECT * FROM c WHERE prev IS NOT NULL
), pd AS (
  SELECT principal, prev, eventName, day, count(*) AS n FROM calls GROUP BY ALL
), fu AS (
  SELECT principal, eventName, min(day) AS fd FROM e WHERE principal IS NOT NULL GROUP BY ALL
), s AS (
  SELECT c.dt, c.principal, c.ts AS event_time, c.eventId, c.prev AS prev_api, c.eventName,
         (SELECT coalesce(sum(n), 0) FROM pd WHERE pd.principal = c.principal AND pd.prev = c.prev
            AND pd.eventName = c.eventName AND pd.day < c.day) AS prior_transitions,
         (SELECT coalesce(sum(n), 0) FROM pd WHERE pd.principal = c.principal AND pd.prev = c.prev AND pd.day < c.day) AS prior_from,
         (SELECT count(*) FROM fu WHERE fu.principal = c.principal AND fu.fd < c.day) AS known
  FROM calls c
)
SELECT dt, principal, event_time, eventId, prev_api, eventName,
       CAST(prior_transitions AS BIGINT) AS prior_transitions, CAST(prior_from AS BIGINT) AS prior_from,
       (prior_transitions + 0.5) / (prior_from + 0.5 * (known + 1)) AS probability,
       -log2((prior_transitions + 0.5) / (prior_from + 0.5 * (known + 1))) AS surprise,
       prior_from >= 20 AND (prior_transitions + 0.5) / (prior_from + 0.5 * (known + 1)) < 0.01 AS rare
FROM s
