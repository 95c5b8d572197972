-- Token lists without nulls, counted and rendered as compact JSON.
SELECT pool, snapshot_date,
  list_filter(coalesce(underlying_tokens, []), lambda x: x IS NOT NULL) AS underlying_tokens,
  CAST(len(list_filter(coalesce(underlying_tokens, []), lambda x: x IS NOT NULL)) AS INTEGER) AS underlying_count,
  CAST(to_json(list_filter(coalesce(underlying_tokens, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS VARCHAR) AS underlying_json,
  list_filter(coalesce(reward_tokens, []), lambda x: x IS NOT NULL) AS reward_tokens,
  CAST(len(list_filter(coalesce(reward_tokens, []), lambda x: x IS NOT NULL)) AS INTEGER) AS reward_count,
  CAST(to_json(list_filter(coalesce(reward_tokens, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS VARCHAR) AS reward_json
FROM pool_snapshots
