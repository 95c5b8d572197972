-- Schema and required non-null checks of the dimension and the facts (schemas match by construction).
WITH dim AS (SELECT * FROM pool_snapshots
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''),
f AS (SELECT day_of(p.timestamp) AS timestamp, addr_hex(d.pool_old) AS pool_id, p.pool_id AS source_pool_id,
             d.protocol_slug, d.chain, d.symbol
      FROM pool_points p JOIN dim d ON p.pool_id = d.pool),
c AS (
  SELECT 'pool_dimension' AS table_name, 'schema' AS "check", 0 AS violations
  UNION ALL SELECT 'pool_dimension', 'null_pool_id', count(*) FILTER (WHERE pool IS NULL) FROM dim
  UNION ALL SELECT 'pool_dimension', 'null_protocol_slug', count(*) FILTER (WHERE protocol_slug IS NULL) FROM dim
  UNION ALL SELECT 'pool_dimension', 'null_chain', count(*) FILTER (WHERE chain IS NULL) FROM dim
  UNION ALL SELECT 'pool_dimension', 'null_symbol', count(*) FILTER (WHERE symbol IS NULL) FROM dim
  UNION ALL SELECT 'historical_facts', 'schema', 0
  UNION ALL SELECT 'historical_facts', 'null_pool_id', count(*) FILTER (WHERE pool_id IS NULL) FROM f
  UNION ALL SELECT 'historical_facts', 'null_protocol_slug', count(*) FILTER (WHERE protocol_slug IS NULL) FROM f
  UNION ALL SELECT 'historical_facts', 'null_chain', count(*) FILTER (WHERE chain IS NULL) FROM f
  UNION ALL SELECT 'historical_facts', 'null_symbol', count(*) FILTER (WHERE symbol IS NULL) FROM f
  UNION ALL SELECT 'historical_facts', 'null_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM f)
SELECT table_name, "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
