-- Rule violations of the dimension and the facts.
WITH dim AS (SELECT * FROM pool_snapshots
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''),
f AS (SELECT day_of(p.timestamp) AS timestamp, d.protocol_slug, d.chain, p.tvl_usd, p.apy
      FROM pool_points p JOIN dim d ON p.pool_id = d.pool),
rd AS (SELECT count(*) FILTER (WHERE protocol_slug IS NULL OR protocol_slug = '') AS a,
              count(*) FILTER (WHERE chain IS NULL OR chain = '') AS b,
              count(*) FILTER (WHERE tvl_usd < 0) AS c,
              count(*) FILTER (WHERE isnan(apy) OR apy < -100 OR apy > 1000) AS d,
              count(*) FILTER (WHERE timestamp IS NULL OR timestamp = '') AS e FROM dim),
rf AS (SELECT count(*) FILTER (WHERE protocol_slug IS NULL OR protocol_slug = '') AS a,
              count(*) FILTER (WHERE chain IS NULL OR chain = '') AS b,
              count(*) FILTER (WHERE tvl_usd < 0) AS c,
              count(*) FILTER (WHERE isnan(apy) OR apy < -100 OR apy > 1000) AS d,
              count(*) FILTER (WHERE timestamp IS NULL) AS e FROM f)
SELECT 'pool_dimension' AS table_name, 'null_or_empty_protocol_slug' AS rule, 'error' AS severity, a AS violations FROM rd
UNION ALL SELECT 'pool_dimension', 'null_or_empty_chain', 'error', b FROM rd
UNION ALL SELECT 'pool_dimension', 'negative_tvl', 'warning', c FROM rd
UNION ALL SELECT 'pool_dimension', 'apy_out_of_range', 'warning', d FROM rd
UNION ALL SELECT 'pool_dimension', 'null_or_empty_timestamp', 'info', e FROM rd
UNION ALL SELECT 'historical_facts', 'null_or_empty_protocol_slug', 'error', a FROM rf
UNION ALL SELECT 'historical_facts', 'null_or_empty_chain', 'error', b FROM rf
UNION ALL SELECT 'historical_facts', 'negative_tvl', 'warning', c FROM rf
UNION ALL SELECT 'historical_facts', 'apy_out_of_range', 'warning', d FROM rf
UNION ALL SELECT 'historical_facts', 'null_or_empty_timestamp', 'info', e FROM rf
