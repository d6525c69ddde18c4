-- Closed form: L(x,t,n) = A(n) + sum_{k=t}^{n-1} D(k) with beta functions from lgamma, at alpha=0.825, beta=0.68, gamma=0.0876, delta=1.385.
-- Posterior means: alpha/(alpha+beta) L(alpha+1)/L and gamma/(gamma+delta) L(gamma+1)/L.
WITH parsed AS (
    SELECT client_id,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day,
        app_name, channel, locale, normalized_channel, os, normalized_os_version, country
    FROM clients_daily
),
rows AS (
    SELECT * FROM parsed
    WHERE app_name = 'Lumen' AND channel = 'release' AND bucket IS NOT NULL AND day IS NOT NULL
),
model AS (
    SELECT client_id, bucket, min(day) AS min_day, max(day) AS max_day, count(DISTINCT day) AS n_days
    FROM rows WHERE day >= DATE '2025-11-01' AND day < DATE '2026-03-01'
    GROUP BY client_id, bucket
),
rfn AS (
    SELECT client_id, bucket AS sample_id, CAST(n_days - 1 AS BIGINT) AS x,
        CAST(date_diff('day', min_day, max_day) AS BIGINT) AS t,
        CAST(date_diff('day', min_day, DATE '2026-03-01') - 1 AS BIGINT) AS n
    FROM model
)
SELECT client_id, sample_id, x AS frequency, t AS recency, n,
    0.825 / (0.825 + 0.68) * (exp((lgamma((0.825 + 1) + x) + lgamma(0.68 + n - x) - lgamma(((0.825 + 1) + x) + (0.68 + n - x))) - (lgamma((0.825 + 1)) + lgamma(0.68) - lgamma(((0.825 + 1)) + (0.68))) + (lgamma(0.0876) + lgamma(1.385 + n + 0) - lgamma((0.0876) + (1.385 + n + 0))) - (lgamma(0.0876) + lgamma(1.385) - lgamma((0.0876) + (1.385)))) + (SELECT coalesce(sum(exp((lgamma((0.825 + 1) + x) + lgamma(0.68 + k - x) - lgamma(((0.825 + 1) + x) + (0.68 + k - x))) - (lgamma((0.825 + 1)) + lgamma(0.68) - lgamma(((0.825 + 1)) + (0.68))) + (lgamma(0.0876 + 1) + lgamma(1.385 + k) - lgamma((0.0876 + 1) + (1.385 + k))) - (lgamma(0.0876) + lgamma(1.385) - lgamma((0.0876) + (1.385))))), 0) FROM range(t, n) r(k))) / (exp((lgamma(0.825 + x) + lgamma(0.68 + n - x) - lgamma((0.825 + x) + (0.68 + n - x))) - (lgamma(0.825) + lgamma(0.68) - lgamma((0.825) + (0.68))) + (lgamma(0.0876) + lgamma(1.385 + n + 0) - lgamma((0.0876) + (1.385 + n + 0))) - (lgamma(0.0876) + lgamma(1.385) - lgamma((0.0876) + (1.385)))) + (SELECT coalesce(sum(exp((lgamma(0.825 + x) + lgamma(0.68 + k - x) - lgamma((0.825 + x) + (0.68 + k - x))) - (lgamma(0.825) + lgamma(0.68) - lgamma((0.825) + (0.68))) + (lgamma(0.0876 + 1) + lgamma(1.385 + k) - lgamma((0.0876 + 1) + (1.385 + k))) - (lgamma(0.0876) + lgamma(1.385) - lgamma((0.0876) + (1.385))))), 0) FROM range(t, n) r(k))) AS prob_daily_usage,
    0.0876 / (0.0876 + 1.385) * (exp((lgamma(0.825 + x) + lgamma(0.68 + n - x) - lgamma((0.825 + x) + (0.68 + n - x))) - (lgamma(0.825) + lgamma(0.68) - lgamma((0.825) + (0.68))) + (lgamma((0.0876 + 1)) + lgamma(1.385 + n + 0) - lgamma(((0.0876 + 1)) + (1.385 + n + 0))) - (lgamma((0.0876 + 1)) + lgamma(1.385) - lgamma(((0.0876 + 1)) + (1.385)))) + (SELECT coalesce(sum(exp((lgamma(0.825 + x) + lgamma(0.68 + k - x) - lgamma((0.825 + x) + (0.68 + k - x))) - (lgamma(0.825) + lgamma(0.68) - lgamma((0.825) + (0.68))) + (lgamma((0.0876 + 1) + 1) + lgamma(1.385 + k) - lgamma(((0.0876 + 1) + 1) + (1.385 + k))) - (lgamma((0.0876 + 1)) + lgamma(1.385) - lgamma(((0.0876 + 1)) + (1.385))))), 0) FROM range(t, n) r(k))) / (exp((lgamma(0.825 + x) + lgamma(0.68 + n - x) - lgamma((0.825 + x) + (0.68 + n - x))) - (lgamma(0.825) + lgamma(0.68) - lgamma((0.825) + (0.68))) + (lgamma(0.0876) + lgamma(1.385 + n + 0) - lgamma((0.0876) + (1.385 + n + 0))) - (lgamma(0.0876) + lgamma(1.385) - lgamma((0.0876) + (1.385)))) + (SELECT coalesce(sum(exp((lgamma(0.825 + x) + lgamma(0.68 + k - x) - lgamma((0.825 + x) + (0.68 + k - x))) - (lgamma(0.825) + lgamma(0.68) - lgamma((0.825) + (0.68))) + (lgamma(0.0876 + 1) + lgamma(1.385 + k) - lgamma((0.0876 + 1) + (1.385 + k))) - (lgamma(0.0876) + lgamma(1.385) - lgamma((0.0876) + (1.385))))), 0) FROM range(t, n) r(k))) AS prob_daily_leave
FROM rfn
