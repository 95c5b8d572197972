-- The load log under its declared types, with the cells that failed to cast.
WITH c AS (
  SELECT marker_id, data_type, target_date, loaded_at AS raw, row_count,
    CASE WHEN regexp_full_match(loaded_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
           OR regexp_full_match(loaded_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(replace(replace(loaded_at, 'Z', ''), '+00:00', '') AS TIMESTAMP) END AS loaded_ts
  FROM load_markers)
SELECT marker_id, data_type, target_date, loaded_ts AS loaded_at, row_count,
  CASE WHEN raw IS NOT NULL AND loaded_ts IS NULL THEN ['loaded_at'] ELSE []::VARCHAR[] END AS failed
FROM c
