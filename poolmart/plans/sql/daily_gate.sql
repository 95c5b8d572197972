-- The daily gate's verdict on the facts of 2024-12-20.
WITH dim AS (SELECT pool, protocol_slug, chain, symbol, pool_old FROM pool_snapshots
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''),
f AS (SELECT day_of(p.timestamp) AS timestamp, addr_hex(d.pool_old) AS pool_id, p.pool_id AS source_pool_id,
             d.protocol_slug, d.chain, d.symbol, p.tvl_usd, p.apy, p.apy_base, p.apy_reward
      FROM pool_points p JOIN dim d ON p.pool_id = d.pool WHERE day_of(p.timestamp) = DATE '2024-12-20'),
g AS (SELECT count(*) AS n,
        bool_or(pool_id IS NULL) AS a, bool_or(source_pool_id IS NULL) AS b, bool_or(timestamp IS NULL) AS c,
        bool_or(tvl_usd IS NULL) AS d, bool_or(timestamp IS NOT NULL AND timestamp <> DATE '2024-12-20') AS e,
        (SELECT count(*) FROM (SELECT * FROM f GROUP BY ALL HAVING count(*) > 1)) > 0 AS dup FROM f),
r AS (SELECT n, list_filter([CASE WHEN a THEN 'null_pool_id' END, CASE WHEN b THEN 'null_source_pool_id' END,
          CASE WHEN c THEN 'null_timestamp' END, CASE WHEN d THEN 'null_tvl_usd' END,
          CASE WHEN e THEN 'wrong_day' END, CASE WHEN dup THEN 'duplicate_rows' END], lambda x: x IS NOT NULL) AS reasons FROM g)
SELECT DATE '2024-12-20' AS target_date, n AS rows,
  CASE WHEN n < 100 THEN 'low_count' WHEN n > 10000 THEN 'high_count' END AS warning,
  reasons, len(reasons) = 0 AS accepted
FROM r
