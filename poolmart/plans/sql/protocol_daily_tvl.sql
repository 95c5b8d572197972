-- Daily TVL and distinct pools per protocol and chain over the facts.
WITH dim AS (
  SELECT pool, protocol_slug, chain FROM pool_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''),
f AS (SELECT day_of(p.timestamp) AS timestamp, d.protocol_slug, d.chain, p.pool_id AS source_pool_id, p.tvl_usd
      FROM pool_points p JOIN dim d ON p.pool_id = d.pool)
SELECT timestamp, protocol_slug, chain, coalesce(sum(tvl_usd), 0.0) AS tvl_usd, count(DISTINCT source_pool_id) AS pools
FROM f WHERE timestamp IS NOT NULL GROUP BY ALL
