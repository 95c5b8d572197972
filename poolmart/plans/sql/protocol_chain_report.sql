-- Per protocol and chain: pools, points, day range, last day's TVL and mean APY.
WITH dim AS (
  SELECT pool, protocol_slug, chain FROM pool_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''),
f AS (SELECT day_of(p.timestamp) AS timestamp, d.protocol_slug, d.chain, p.pool_id AS source_pool_id, p.tvl_usd, p.apy
      FROM pool_points p JOIN dim d ON p.pool_id = d.pool),
g AS (SELECT protocol_slug, chain, count(DISTINCT source_pool_id) AS pools, count(*) AS points,
             min(timestamp) AS first_day, max(timestamp) AS last_day, avg(not_nan(apy)) AS mean_apy
      FROM f GROUP BY ALL)
SELECT g.protocol_slug, g.chain, g.pools, g.points, g.first_day, g.last_day,
  coalesce((SELECT sum(f.tvl_usd) FROM f WHERE f.protocol_slug IS NOT DISTINCT FROM g.protocol_slug
            AND f.chain IS NOT DISTINCT FROM g.chain AND f.timestamp = g.last_day), 0.0) AS tvl_last_day,
  g.mean_apy
FROM g
