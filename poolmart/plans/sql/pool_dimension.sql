-- Plain dimension: newest snapshot, non-empty slugs, pool renamed pool_id.
SELECT pool AS pool_id, protocol_slug, chain, symbol, underlying_tokens, reward_tokens, timestamp,
       tvl_usd, apy, apy_base, apy_reward, pool_old
FROM pool_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots) AND protocol_slug <> ''
