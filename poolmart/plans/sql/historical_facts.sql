-- Every point joined to every dimension row of its pool, keyed by the decoded address.
WITH dim AS (
  SELECT pool, protocol_slug, chain, symbol, pool_old FROM pool_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> '')
SELECT day_of(p.timestamp) AS timestamp, addr_hex(d.pool_old) AS pool_id, p.pool_id AS source_pool_id,
       d.protocol_slug, d.chain, d.symbol, p.tvl_usd, p.apy, p.apy_base, p.apy_reward
FROM pool_points p JOIN dim d ON p.pool_id = d.pool
