-- Scores for each run date 2026-02-22..2026-02-28 over its own 120-day window, each with the parameters as of that date (closed form).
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
runs AS (SELECT CAST(range AS DATE) AS run_date FROM range(DATE '2026-02-22', DATE '2026-03-01', INTERVAL 1 DAY)),
model AS (
    SELECT r.run_date, client_id, bucket, min(day) AS min_day, max(day) AS max_day, count(DISTINCT day) AS n_days
    FROM runs r JOIN rows ON day BETWEEN r.run_date - INTERVAL 119 DAY AND r.run_date
    GROUP BY r.run_date, client_id, bucket
),
rfn AS (
    SELECT run_date, client_id, bucket AS sample_id, CAST(n_days - 1 AS BIGINT) AS x, CAST(date_diff('day', min_day, max_day) AS BIGINT) AS t,
        CAST(date_diff('day', min_day, run_date + INTERVAL 1 DAY) - 1 AS BIGINT) AS n
    FROM model
),
rp AS (
    SELECT r.run_date, m.alpha, m.beta, m.gamma, m.delta FROM runs r JOIN model_params m
      ON m.submission_date_s3 = (SELECT max(submission_date_s3) FROM model_params q WHERE q.submission_date_s3 <= r.run_date)
)
SELECT f.run_date AS submission_date_s3, client_id, sample_id, t AS recency, x AS frequency, n AS num_opportunities,
    exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_active,
    (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 8) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS e_total_days_in_next_7_days, (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 29) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS e_total_days_in_next_28_days,
    1 - (exp((lgamma(p.alpha + x) + lgamma(p.beta + n + 28 - x) - lgamma((p.alpha + x) + (p.beta + n + 28 - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 28 + 0) - lgamma((p.gamma) + (p.delta + n + 28 + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n + 28) r(k))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_mau
FROM rfn f JOIN rp p ON f.run_date = p.run_date
