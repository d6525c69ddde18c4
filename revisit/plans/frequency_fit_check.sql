-- Observed and expected clients per frequency of panel_six (n = 6) at alpha=1, beta=1, gamma=0.5, delta=3.
WITH hist AS (
    SELECT frequency, n, sum(n_custs) AS n_custs FROM pattern_counts
    WHERE cohort = 'panel_six' AND frequency >= 0 AND frequency <= recency AND recency <= n
      AND ((frequency = 0) = (recency = 0))
    GROUP BY ALL
),
total AS (SELECT sum(n_custs) AS total, max(n) AS n FROM hist),
xs AS (SELECT range AS x, n, total FROM total, range(0, n + 1))
SELECT CAST(x AS BIGINT) AS frequency,
    CAST(coalesce((SELECT sum(n_custs) FROM hist h WHERE h.frequency = xs.x), 0) AS BIGINT) AS observed,
    total * (
        exp((lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1)) + ((lgamma(1.0 + x) + lgamma(1.0 + n - x) - lgamma((1.0 + x) + (1.0 + n - x))) - (lgamma(1.0) + lgamma(1.0) - lgamma((1.0) + (1.0)))) + (lgamma(0.5) + lgamma(3.0 + n) - lgamma((0.5) + (3.0 + n))) - (lgamma(0.5) + lgamma(3.0) - lgamma((0.5) + (3.0))))
        + (SELECT coalesce(sum(exp((lgamma(i + 1) - lgamma(x + 1) - lgamma(i - x + 1)) + ((lgamma(1.0 + x) + lgamma(1.0 + i - x) - lgamma((1.0 + x) + (1.0 + i - x))) - (lgamma(1.0) + lgamma(1.0) - lgamma((1.0) + (1.0)))) + (lgamma(0.5 + 1) + lgamma(3.0 + i) - lgamma((0.5 + 1) + (3.0 + i))) - (lgamma(0.5) + lgamma(3.0) - lgamma((0.5) + (3.0))))), 0)
           FROM range(x, n) r(i))
    ) AS expected
FROM xs
