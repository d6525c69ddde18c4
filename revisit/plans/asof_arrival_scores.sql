-- Scores as of 2026-02-28 from warehouse rows landed by 2026-03-01 06:00 (closed form, parameters as of that date).
WITH rows AS (
    SELECT client_id, sample_id, submission_date AS day, locale, normalized_channel, os, normalized_os_version, country
    FROM clients_daily_typed
    WHERE app_name = 'Lumen' AND channel = 'release' AND sample_id BETWEEN 0 AND 99 AND ingested_at <= TIMESTAMP '2026-03-01 06:00:00'
      AND submission_date >= DATE '2025-11-01' AND submission_date < DATE '2026-03-01'
),
model AS (
    SELECT client_id, sample_id, min(day) AS min_day, max(day) AS max_day, count(DISTINCT day) AS n_days,
        first(locale ORDER BY day, locale NULLS FIRST) AS locale,
        first(normalized_channel ORDER BY day, normalized_channel NULLS FIRST) AS normalized_channel,
        first(os ORDER BY day, os NULLS FIRST) AS os,
        first(normalized_os_version ORDER BY day, normalized_os_version NULLS FIRST) AS normalized_os_version,
        first(country ORDER BY day, country NULLS FIRST) AS country
    FROM rows GROUP BY client_id, sample_id
),
rfn AS (
    SELECT *, CAST(n_days - 1 AS BIGINT) AS x, CAST(date_diff('day', min_day, max_day) AS BIGINT) AS t,
        CAST(date_diff('day', min_day, DATE '2026-03-01') - 1 AS BIGINT) AS n
    FROM model
),
p AS (
    SELECT alpha, beta, gamma, delta FROM model_params
    WHERE submission_date_s3 = (SELECT max(submission_date_s3) FROM model_params WHERE submission_date_s3 <= DATE '2026-02-28')
)
SELECT client_id, sample_id, t AS recency, x AS frequency, n AS num_opportunities,
    exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_active,
    (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 29) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS e_total_days_in_next_28_days,
    1 - (exp((lgamma(p.alpha + x) + lgamma(p.beta + n + 28 - x) - lgamma((p.alpha + x) + (p.beta + n + 28 - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 28 + 0) - lgamma((p.gamma) + (p.delta + n + 28 + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n + 28) r(k))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_mau
FROM rfn, p
