-- Per loaded day: points fetched after the day's first daily-facts load.
WITH m AS (
  SELECT target_date,
    CASE WHEN regexp_full_match(loaded_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
           OR regexp_full_match(loaded_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(replace(replace(loaded_at, 'Z', ''), '+00:00', '') AS TIMESTAMP) END AS loaded_ts
  FROM load_markers WHERE data_type = 'facts_daily'),
loads AS (SELECT target_date, min(loaded_ts) AS loaded_at FROM m WHERE loaded_ts IS NOT NULL GROUP BY 1)
SELECT l.target_date, l.loaded_at, count(*) AS late_points, count(DISTINCT p.pool_id) AS late_pools
FROM pool_points p JOIN loads l ON day_of(p.timestamp) = l.target_date
WHERE CAST(p.fetched_at AS TIMESTAMP) > l.loaded_at GROUP BY 1, 2
