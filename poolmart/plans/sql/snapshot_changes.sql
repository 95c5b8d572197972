-- Pools added, removed, changed and unchanged per snapshot versus the previous one.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pool, snapshot_date ORDER BY timestamp DESC NULLS LAST, tvl_usd DESC NULLS LAST) AS rn FROM pool_snapshots) WHERE rn = 1),
dates AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
          FROM (SELECT DISTINCT snapshot_date FROM pool_snapshots WHERE snapshot_date IS NOT NULL)),
cur AS (SELECT dates.d, r.* FROM dates JOIN r ON r.snapshot_date = dates.d WHERE dates.prev IS NOT NULL),
old AS (SELECT dates.d, r.* FROM dates JOIN r ON r.snapshot_date = dates.prev),
pairs AS (
  SELECT coalesce(c.d, o.d) AS d, c.pool AS cp, o.pool AS pp,
   (c.protocol_slug IS NOT DISTINCT FROM o.protocol_slug AND c.chain IS NOT DISTINCT FROM o.chain AND c.symbol IS NOT DISTINCT FROM o.symbol
    AND c.underlying_tokens IS NOT DISTINCT FROM o.underlying_tokens AND c.reward_tokens IS NOT DISTINCT FROM o.reward_tokens
    AND c.tvl_usd IS NOT DISTINCT FROM o.tvl_usd AND c.apy IS NOT DISTINCT FROM o.apy AND c.apy_base IS NOT DISTINCT FROM o.apy_base
    AND c.apy_reward IS NOT DISTINCT FROM o.apy_reward AND c.pool_old IS NOT DISTINCT FROM o.pool_old) AS same
  FROM cur c FULL OUTER JOIN old o ON c.d = o.d AND c.pool = o.pool)
SELECT d AS snapshot_date,
  count(*) FILTER (WHERE pp IS NULL) AS added, count(*) FILTER (WHERE cp IS NULL) AS removed,
  count(*) FILTER (WHERE cp IS NOT NULL AND pp IS NOT NULL AND NOT same) AS changed,
  count(*) FILTER (WHERE cp IS NOT NULL AND pp IS NOT NULL AND same) AS unchanged
FROM pairs GROUP BY d
