-- Fact rows per address on 2024-12-20.
WITH dim AS (SELECT pool, pool_old FROM pool_snapshots
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> '')
SELECT CASE WHEN addr_hex(d.pool_old) IS NOT NULL THEN '0x' || addr_hex(d.pool_old) END AS address, count(*) AS rows
FROM pool_points p JOIN dim d ON p.pool_id = d.pool
WHERE day_of(p.timestamp) = DATE '2024-12-20' GROUP BY 1
