-- Rows, nulls per column and duplicate keys of the dimension and the facts.
WITH dim AS (SELECT pool AS pool_id, protocol_slug, chain, symbol, underlying_tokens, reward_tokens, timestamp,
                    tvl_usd, apy, apy_base, apy_reward, pool_old FROM pool_snapshots
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''),
f AS (SELECT day_of(p.timestamp) AS timestamp, addr_hex(d.pool_old) AS pool_id, p.pool_id AS source_pool_id,
             d.protocol_slug, d.chain, d.symbol, p.tvl_usd, p.apy, p.apy_base, p.apy_reward
      FROM pool_points p JOIN dim d ON p.pool_id = d.pool_id),
dn AS (UNPIVOT (SELECT count(*) FILTER (WHERE pool_id IS NULL) AS "nulls:pool_id",
        count(*) FILTER (WHERE protocol_slug IS NULL) AS "nulls:protocol_slug", count(*) FILTER (WHERE chain IS NULL) AS "nulls:chain",
        count(*) FILTER (WHERE symbol IS NULL) AS "nulls:symbol", count(*) FILTER (WHERE underlying_tokens IS NULL) AS "nulls:underlying_tokens",
        count(*) FILTER (WHERE reward_tokens IS NULL) AS "nulls:reward_tokens", count(*) FILTER (WHERE timestamp IS NULL) AS "nulls:timestamp",
        count(*) FILTER (WHERE tvl_usd IS NULL) AS "nulls:tvl_usd", count(*) FILTER (WHERE apy IS NULL) AS "nulls:apy",
        count(*) FILTER (WHERE apy_base IS NULL) AS "nulls:apy_base", count(*) FILTER (WHERE apy_reward IS NULL) AS "nulls:apy_reward",
        count(*) FILTER (WHERE pool_old IS NULL) AS "nulls:pool_old", count(*) AS rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT pool_id FROM dim)) AS duplicates FROM dim)
       ON COLUMNS(*) INTO NAME metric VALUE value),
fn AS (UNPIVOT (SELECT count(*) FILTER (WHERE timestamp IS NULL) AS "nulls:timestamp",
        count(*) FILTER (WHERE pool_id IS NULL) AS "nulls:pool_id", count(*) FILTER (WHERE source_pool_id IS NULL) AS "nulls:source_pool_id",
        count(*) FILTER (WHERE protocol_slug IS NULL) AS "nulls:protocol_slug", count(*) FILTER (WHERE chain IS NULL) AS "nulls:chain",
        count(*) FILTER (WHERE symbol IS NULL) AS "nulls:symbol", count(*) FILTER (WHERE tvl_usd IS NULL) AS "nulls:tvl_usd",
        count(*) FILTER (WHERE apy IS NULL) AS "nulls:apy", count(*) FILTER (WHERE apy_base IS NULL) AS "nulls:apy_base",
        count(*) FILTER (WHERE apy_reward IS NULL) AS "nulls:apy_reward", count(*) AS rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT timestamp, pool_id FROM f)) AS duplicates FROM f)
       ON COLUMNS(*) INTO NAME metric VALUE value)
SELECT 'pool_dimension' AS table_name, metric, CAST(value AS BIGINT) AS value FROM dn
UNION ALL SELECT 'historical_facts', metric, CAST(value AS BIGINT) FROM fn
