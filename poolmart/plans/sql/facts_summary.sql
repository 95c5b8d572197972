-- One-row summary of the fact history.
WITH dim AS (
  SELECT pool FROM pool_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''),
f AS (SELECT day_of(p.timestamp) AS timestamp, p.pool_id AS source_pool_id, p.tvl_usd, p.apy, p.apy_base, p.apy_reward
      FROM pool_points p JOIN dim d ON p.pool_id = d.pool)
SELECT count(*) AS rows, count(DISTINCT source_pool_id) AS distinct_pools, min(timestamp) AS min_date,
       max(timestamp) AS max_date, coalesce(sum(tvl_usd), 0.0) AS tvl_usd_sum, avg(apy) AS mean_apy,
       avg(apy_base) AS mean_apy_base, avg(apy_reward) AS mean_apy_reward
FROM f
