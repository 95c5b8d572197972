-- Ten equal-width bins of history TVL.
WITH v AS (SELECT tvl_usd AS v FROM pool_points WHERE tvl_usd IS NOT NULL AND NOT isnan(tvl_usd)),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10.0 AS w FROM v),
bins AS (SELECT range AS bin FROM range(1, 11)),
c AS (SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(greatest(CAST(floor((v.v - b.lo) / b.w) AS INTEGER) + 1, 1), 10) END AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(bins.bin AS INTEGER) AS bin, b.lo + (bins.bin - 1) * b.w AS lower, b.lo + bins.bin * b.w AS upper, coalesce(c.n, 0) AS count
FROM bins, b LEFT JOIN c ON c.bin = bins.bin WHERE b.lo IS NOT NULL
