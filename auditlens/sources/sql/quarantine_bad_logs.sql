-- Undecodable log objects and malformed records, written for DuckDB over the log_bodies view.
WITH b AS (
  SELECT log_key, try_cast(body AS JSON) AS j FROM log_bodies
), bad AS (
  SELECT log_key FROM b WHERE j IS NULL OR json_type(j, '$.Records') IS DISTINCT FROM 'ARRAY'
), r AS (
  SELECT log_key, CAST(i - 1 AS BIGINT) AS record_index, json_extract(j, '$.Records[' || (i - 1) || ']') AS rec
  FROM b, range(1, CAST(json_array_length(j, '$.Records') AS BIGINT) + 1) AS t(i)
  WHERE j IS NOT NULL AND json_type(j, '$.Records') = 'ARRAY'
), f AS (
  SELECT log_key, record_index,
         json_type(rec, '$.userIdentity') AS ui_type, json_extract_string(rec, '$.userIdentity') AS ui_text,
         json_type(rec, '$.eventTime') AS et_type, json_extract_string(rec, '$.eventTime') AS et_text
  FROM r
)
SELECT log_key, CAST(NULL AS BIGINT) AS record_index, 'invalid_json' AS reason, CAST(NULL AS VARCHAR) AS detail FROM bad
UNION ALL
SELECT log_key, record_index, 'identity_not_object', ui_text FROM f
WHERE ui_type IS NOT NULL AND ui_type NOT IN ('NULL', 'OBJECT')
UNION ALL
SELECT log_key, record_index, 'bad_event_time', CASE WHEN et_type = 'NULL' THEN NULL ELSE et_text END FROM f
WHERE et_type IS NULL OR et_type <> 'VARCHAR'
   OR NOT coalesce(regexp_full_match(et_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                   AND try_cast(et_text AS TIMESTAMPTZ) IS NOT NULL, false)
