-- Keys seen more than once in snapshots and history.
SELECT 'pool_snapshots' AS table_name, pool, strftime(snapshot_date, '%Y-%m-%d') AS at, count(*) AS occurrences
FROM pool_snapshots GROUP BY pool, snapshot_date HAVING count(*) > 1
UNION ALL
SELECT 'pool_points', pool_id, timestamp, count(*) FROM pool_points GROUP BY pool_id, timestamp HAVING count(*) > 1
