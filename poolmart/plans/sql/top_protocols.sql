-- The ten protocols with the largest TVL.
SELECT CAST(row_number() OVER (ORDER BY tvl DESC, slug, id) AS INTEGER) AS rank, slug, name, tvl
FROM protocols WHERE tvl IS NOT NULL ORDER BY tvl DESC, slug, id LIMIT 10
