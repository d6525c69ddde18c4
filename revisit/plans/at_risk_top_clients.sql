-- Per first-day country, the ten rows with frequency >= 20 and the lowest prob_active (ties: higher frequency, smaller id, smaller bucket).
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
    SELECT client_id, bucket, min(day) AS min_day, max(day) AS max_day, count(DISTINCT day) AS n_days,
        first(country ORDER BY day, country NULLS FIRST) AS country
    FROM rows WHERE day >= DATE '2025-11-01' AND day < DATE '2026-03-01'
    GROUP BY client_id, bucket
),
rfn AS (
    SELECT client_id, bucket AS sample_id, country, CAST(n_days - 1 AS BIGINT) AS x, CAST(date_diff('day', min_day, max_day) AS BIGINT) AS t,
        CAST(date_diff('day', min_day, DATE '2026-03-01') - 1 AS BIGINT) AS n
    FROM model
),
p AS (
    SELECT alpha, beta, gamma, delta FROM model_params
    WHERE submission_date_s3 = (SELECT max(submission_date_s3) FROM model_params WHERE submission_date_s3 <= DATE '2026-02-28')
),
scored AS (
    SELECT client_id, sample_id, country, x, t, n, exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_active
    FROM rfn, p WHERE x >= 20
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY prob_active, x DESC, client_id, sample_id) AS rank FROM scored
)
SELECT country, CAST(rank AS INTEGER) AS rank, client_id, sample_id, x AS frequency, t AS recency, n AS num_opportunities, prob_active
FROM ranked WHERE rank <= 10
