-- Snapshot measures times one million, truncated toward zero.
SELECT pool, snapshot_date,
  CAST(trunc(not_nan(tvl_usd) * 1000000.0) AS BIGINT) AS tvl_usd_int,
  CAST(trunc(not_nan(apy) * 1000000.0) AS BIGINT) AS apy_int,
  CAST(trunc(not_nan(apy_base) * 1000000.0) AS BIGINT) AS apy_base_int,
  CAST(trunc(not_nan(apy_reward) * 1000000.0) AS BIGINT) AS apy_reward_int
FROM pool_snapshots
