-- One-row summary of the plain dimension; null counts as one distinct value.
WITH d AS (SELECT * FROM pool_snapshots
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> '')
SELECT count(*) AS rows,
  count(DISTINCT protocol_slug) + max(CASE WHEN protocol_slug IS NULL THEN 1 ELSE 0 END) AS distinct_protocols,
  count(DISTINCT chain) + max(CASE WHEN chain IS NULL THEN 1 ELSE 0 END) AS distinct_chains,
  count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS distinct_symbols,
  count(DISTINCT timestamp) + max(CASE WHEN timestamp IS NULL THEN 1 ELSE 0 END) AS distinct_timestamps,
  count(DISTINCT pool_old) + max(CASE WHEN pool_old IS NULL THEN 1 ELSE 0 END) AS distinct_pool_old,
  avg(coalesce(len(underlying_tokens), 0)) AS avg_underlying_tokens,
  avg(coalesce(len(reward_tokens), 0)) AS avg_reward_tokens,
  coalesce(sum(tvl_usd), 0.0) AS tvl_usd_sum, avg(apy) AS mean_apy, avg(apy_base) AS mean_apy_base,
  avg(apy_reward) AS mean_apy_reward
FROM d
