-- One row per (pool_id, timestamp): latest fetched_at, then greatest TVL; versions = distinct rows per key.
WITH d AS (SELECT DISTINCT * FROM pool_points WHERE timestamp IS NOT NULL AND timestamp <> ''),
r AS (SELECT *, count(*) OVER (PARTITION BY pool_id, timestamp) AS versions,
             row_number() OVER (PARTITION BY pool_id, timestamp ORDER BY fetched_at DESC, tvl_usd DESC NULLS LAST, apy DESC NULLS LAST, apy_base DESC NULLS LAST, apy_reward DESC NULLS LAST) AS rn
      FROM d)
SELECT pool_id, timestamp, tvl_usd, apy, apy_base, apy_reward, fetched_at, versions FROM r WHERE rn = 1
