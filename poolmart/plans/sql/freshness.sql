-- Per dataset: last readable load not after 2025-01-02T00:00Z, its age in hours, and freshness.
WITH m AS (
  SELECT data_type,
    CASE WHEN regexp_full_match(loaded_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
           OR regexp_full_match(loaded_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(replace(replace(loaded_at, 'Z', ''), '+00:00', '') AS TIMESTAMP) END AS loaded_ts
  FROM load_markers),
last AS (SELECT data_type, max(loaded_ts) AS last_loaded FROM m WHERE loaded_ts IS NOT NULL AND loaded_ts <= TIMESTAMP '2025-01-02 00:00:00' GROUP BY 1),
wanted AS (SELECT unnest(['pools', 'tvl', 'facts_daily', 'scd2_dimension', 'protocol_tvl']) AS data_type)
SELECT w.data_type, l.last_loaded,
  epoch(TIMESTAMP '2025-01-02 00:00:00' - l.last_loaded) / 3600.0 AS age_hours,
  coalesce(epoch(TIMESTAMP '2025-01-02 00:00:00' - l.last_loaded) / 3600.0 < 24, false) AS fresh
FROM wanted w LEFT JOIN last l USING (data_type)
