-- Scores of every client as of 2026-02-28 (closed form, parameters as of that date), twenty columns.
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
        first(locale ORDER BY day, locale NULLS FIRST) AS locale,
        first(normalized_channel ORDER BY day, normalized_channel NULLS FIRST) AS normalized_channel,
        first(os ORDER BY day, os NULLS FIRST) AS os,
        first(normalized_os_version ORDER BY day, normalized_os_version NULLS FIRST) AS normalized_os_version,
        first(country ORDER BY day, country NULLS FIRST) AS country
    FROM rows WHERE day >= DATE '2025-11-01' AND day < DATE '2026-03-01'
    GROUP BY client_id, bucket
),
rfn AS (
    SELECT *, bucket AS sample_id, CAST(n_days - 1 AS BIGINT) AS x, CAST(date_diff('day', min_day, max_day) AS BIGINT) AS t,
        CAST(date_diff('day', min_day, DATE '2026-03-01') - 1 AS BIGINT) AS n
    FROM model
),
p AS (
    SELECT alpha, beta, gamma, delta FROM model_params
    WHERE submission_date_s3 = (SELECT max(submission_date_s3) FROM model_params WHERE submission_date_s3 <= DATE '2026-02-28')
)
SELECT client_id, sample_id, t AS recency, x AS frequency, n AS num_opportunities, max_day, min_day,
    locale, normalized_channel, os, normalized_os_version, country,
    exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_active,
    (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 8) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS e_total_days_in_next_7_days, (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 15) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS e_total_days_in_next_14_days,
    (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 22) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS e_total_days_in_next_21_days, (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 29) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS e_total_days_in_next_28_days,
    p.alpha / (p.alpha + p.beta) * (exp((lgamma((p.alpha + 1) + x) + lgamma(p.beta + n - x) - lgamma(((p.alpha + 1) + x) + (p.beta + n - x))) - (lgamma((p.alpha + 1)) + lgamma(p.beta) - lgamma(((p.alpha + 1)) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma((p.alpha + 1) + x) + lgamma(p.beta + k - x) - lgamma(((p.alpha + 1) + x) + (p.beta + k - x))) - (lgamma((p.alpha + 1)) + lgamma(p.beta) - lgamma(((p.alpha + 1)) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_daily_usage,
    p.gamma / (p.gamma + p.delta) * (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma((p.gamma + 1)) + lgamma(p.delta + n + 0) - lgamma(((p.gamma + 1)) + (p.delta + n + 0))) - (lgamma((p.gamma + 1)) + lgamma(p.delta) - lgamma(((p.gamma + 1)) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma((p.gamma + 1) + 1) + lgamma(p.delta + k) - lgamma(((p.gamma + 1) + 1) + (p.delta + k))) - (lgamma((p.gamma + 1)) + lgamma(p.delta) - lgamma(((p.gamma + 1)) + (p.delta))))), 0) FROM range(t, n) r(k))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_daily_leave,
    1 - (exp((lgamma(p.alpha + x) + lgamma(p.beta + n + 28 - x) - lgamma((p.alpha + x) + (p.beta + n + 28 - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 28 + 0) - lgamma((p.gamma) + (p.delta + n + 28 + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n + 28) r(k))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_mau
FROM rfn, p
