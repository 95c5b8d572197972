-- The twenty pools with the largest TVL in the newest snapshot, one row per pool.
WITH s AS (SELECT * FROM pool_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots)),
r AS (SELECT *, row_number() OVER (PARTITION BY pool ORDER BY timestamp DESC NULLS LAST, tvl_usd DESC NULLS LAST) AS rn FROM s),
one AS (SELECT * FROM r WHERE rn = 1 AND tvl_usd IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY tvl_usd DESC, pool) AS INTEGER) AS rank, pool, protocol_slug, chain, symbol, tvl_usd
FROM one ORDER BY tvl_usd DESC, pool LIMIT 20
