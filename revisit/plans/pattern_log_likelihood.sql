-- ln L(x,t,n) of each merged valid release_120 pattern at alpha=0.62, beta=0.85, gamma=0.28, delta=5.5 (closed form).
WITH rfn AS (
    SELECT recency AS t, frequency AS x, n, CAST(sum(n_custs) AS BIGINT) AS n_custs
    FROM pattern_counts
    WHERE cohort = 'release_120' AND frequency >= 0 AND frequency <= recency AND recency <= n
      AND ((frequency = 0) = (recency = 0))
    GROUP BY ALL
)
SELECT t AS recency, x AS frequency, n, n_custs, ln((exp((lgamma(0.62 + x) + lgamma(0.85 + n - x) - lgamma((0.62 + x) + (0.85 + n - x))) - (lgamma(0.62) + lgamma(0.85) - lgamma((0.62) + (0.85))) + (lgamma(0.28) + lgamma(5.5 + n + 0) - lgamma((0.28) + (5.5 + n + 0))) - (lgamma(0.28) + lgamma(5.5) - lgamma((0.28) + (5.5)))) + (SELECT coalesce(sum(exp((lgamma(0.62 + x) + lgamma(0.85 + k - x) - lgamma((0.62 + x) + (0.85 + k - x))) - (lgamma(0.62) + lgamma(0.85) - lgamma((0.62) + (0.85))) + (lgamma(0.28 + 1) + lgamma(5.5 + k) - lgamma((0.28 + 1) + (5.5 + k))) - (lgamma(0.28) + lgamma(5.5) - lgamma((0.28) + (5.5))))), 0) FROM range(t, n) r(k)))) AS ln_l,
    n_custs * ln((exp((lgamma(0.62 + x) + lgamma(0.85 + n - x) - lgamma((0.62 + x) + (0.85 + n - x))) - (lgamma(0.62) + lgamma(0.85) - lgamma((0.62) + (0.85))) + (lgamma(0.28) + lgamma(5.5 + n + 0) - lgamma((0.28) + (5.5 + n + 0))) - (lgamma(0.28) + lgamma(5.5) - lgamma((0.28) + (5.5)))) + (SELECT coalesce(sum(exp((lgamma(0.62 + x) + lgamma(0.85 + k - x) - lgamma((0.62 + x) + (0.85 + k - x))) - (lgamma(0.62) + lgamma(0.85) - lgamma((0.62) + (0.85))) + (lgamma(0.28 + 1) + lgamma(5.5 + k) - lgamma((0.28 + 1) + (5.5 + k))) - (lgamma(0.28) + lgamma(5.5) - lgamma((0.28) + (5.5))))), 0) FROM range(t, n) r(k)))) AS weighted
FROM rfn
