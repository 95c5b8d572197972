-- Enriched series of the legacy address shared by most pools in the newest snapshot, in time order.
WITH s AS (SELECT * FROM pool_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots)),
a AS (SELECT pool_old FROM s WHERE pool_old IS NOT NULL GROUP BY pool_old ORDER BY count(DISTINCT pool) DESC, pool_old LIMIT 1)
SELECT p.timestamp, p.pool_id, p.tvl_usd AS historical_tvl_usd, p.apy AS historical_apy, s.protocol_slug, s.chain, s.symbol, s.pool_old
FROM pool_points p JOIN s ON p.pool_id = s.pool WHERE s.pool_old = (SELECT pool_old FROM a)
