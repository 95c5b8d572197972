-- Every point beside each newest-snapshot row of its pool; orphans kept with nulls.
WITH s AS (SELECT * FROM pool_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots))
SELECT p.timestamp, p.pool_id, p.tvl_usd AS historical_tvl_usd, p.apy AS historical_apy,
       p.apy_base AS historical_apy_base, p.apy_reward AS historical_apy_reward,
       s.tvl_usd AS current_tvl_usd, s.apy AS current_apy, s.apy_base AS current_apy_base,
       s.apy_reward AS current_apy_reward, s.protocol_slug, s.chain, s.symbol,
       s.underlying_tokens, s.reward_tokens, s.pool_old
FROM pool_points p LEFT JOIN s ON p.pool_id = s.pool
