-- Every column of the snapshot and history tables summarised by its type.
SELECT 'pool_snapshots' AS table_name, '*' AS column_name, 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', '*', 'columns', 13.0
UNION ALL SELECT 'pool_snapshots', 'pool', 'distinct', CAST(count(DISTINCT pool) + CAST(count(*) FILTER (WHERE pool IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'protocol_slug', 'distinct', CAST(count(DISTINCT protocol_slug) + CAST(count(*) FILTER (WHERE protocol_slug IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'chain', 'distinct', CAST(count(DISTINCT chain) + CAST(count(*) FILTER (WHERE chain IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'symbol', 'distinct', CAST(count(DISTINCT symbol) + CAST(count(*) FILTER (WHERE symbol IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'underlying_tokens', 'mean_length', avg(len(underlying_tokens)) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'underlying_tokens', 'max_length', CAST(max(len(underlying_tokens)) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'reward_tokens', 'mean_length', avg(len(reward_tokens)) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'reward_tokens', 'max_length', CAST(max(len(reward_tokens)) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'timestamp', 'distinct', CAST(count(DISTINCT timestamp) + CAST(count(*) FILTER (WHERE timestamp IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'tvl_usd', 'sum', coalesce(sum(tvl_usd), 0.0) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'tvl_usd', 'mean', avg(tvl_usd) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'apy', 'sum', coalesce(sum(apy), 0.0) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'apy', 'mean', avg(apy) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'apy_base', 'sum', coalesce(sum(apy_base), 0.0) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'apy_base', 'mean', avg(apy_base) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'apy_reward', 'sum', coalesce(sum(apy_reward), 0.0) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'apy_reward', 'mean', avg(apy_reward) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'pool_old', 'distinct', CAST(count(DISTINCT pool_old) + CAST(count(*) FILTER (WHERE pool_old IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_snapshots', 'snapshot_date', 'distinct', CAST(count(DISTINCT snapshot_date) + CAST(count(*) FILTER (WHERE snapshot_date IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_snapshots
UNION ALL SELECT 'pool_points', '*', 'rows', CAST(count(*) AS DOUBLE) FROM pool_points
UNION ALL SELECT 'pool_points', '*', 'distinct_pools', CAST(count(DISTINCT pool_id) AS DOUBLE) FROM pool_points
UNION ALL SELECT 'pool_points', '*', 'min_fetched_at', epoch(min(fetched_at)) FROM pool_points
UNION ALL SELECT 'pool_points', '*', 'max_fetched_at', epoch(max(fetched_at)) FROM pool_points
UNION ALL SELECT 'pool_points', 'pool_id', 'distinct', CAST(count(DISTINCT pool_id) + CAST(count(*) FILTER (WHERE pool_id IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_points
UNION ALL SELECT 'pool_points', 'timestamp', 'distinct', CAST(count(DISTINCT timestamp) + CAST(count(*) FILTER (WHERE timestamp IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_points
UNION ALL SELECT 'pool_points', 'tvl_usd', 'sum', coalesce(sum(tvl_usd), 0.0) FROM pool_points
UNION ALL SELECT 'pool_points', 'tvl_usd', 'mean', avg(tvl_usd) FROM pool_points
UNION ALL SELECT 'pool_points', 'apy', 'sum', coalesce(sum(apy), 0.0) FROM pool_points
UNION ALL SELECT 'pool_points', 'apy', 'mean', avg(apy) FROM pool_points
UNION ALL SELECT 'pool_points', 'apy_base', 'sum', coalesce(sum(apy_base), 0.0) FROM pool_points
UNION ALL SELECT 'pool_points', 'apy_base', 'mean', avg(apy_base) FROM pool_points
UNION ALL SELECT 'pool_points', 'apy_reward', 'sum', coalesce(sum(apy_reward), 0.0) FROM pool_points
UNION ALL SELECT 'pool_points', 'apy_reward', 'mean', avg(apy_reward) FROM pool_points
UNION ALL SELECT 'pool_points', 'fetched_at', 'distinct', CAST(count(DISTINCT fetched_at) + CAST(count(*) FILTER (WHERE fetched_at IS NULL) > 0 AS INTEGER) AS DOUBLE) FROM pool_points
