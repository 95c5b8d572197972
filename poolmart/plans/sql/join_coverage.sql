-- History rows and pools that find their pool in the newest snapshot.
WITH s AS (SELECT DISTINCT pool FROM pool_snapshots
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND pool IS NOT NULL),
c AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE pool_id IN (SELECT pool FROM s)) AS matched_rows,
             count(DISTINCT pool_id) AS history_pools FROM pool_points)
SELECT total_rows, matched_rows, total_rows - matched_rows AS orphan_rows,
       CASE WHEN total_rows > 0 THEN 100.0 * matched_rows / total_rows END AS success_pct,
       history_pools, (SELECT count(*) FROM s) AS snapshot_pools,
       CASE WHEN history_pools > 0 THEN total_rows / history_pools END AS rows_per_pool
FROM c
