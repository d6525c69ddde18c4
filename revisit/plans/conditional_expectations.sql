-- Mean predicted and actual 28-day holdout days per past frequency (closed form, parameters as of 2026-02-14).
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
    FROM rows WHERE day >= DATE '2025-10-18' AND day < DATE '2026-02-15'
    GROUP BY client_id, bucket
),
holdout AS (
    SELECT client_id, count(DISTINCT day) AS n_holdout FROM rows
    WHERE day BETWEEN DATE '2026-02-15' AND DATE '2026-03-14' GROUP BY client_id
),
rfn AS (
    SELECT m.client_id, m.bucket AS sample_id, CAST(n_days - 1 AS BIGINT) AS x, CAST(date_diff('day', min_day, max_day) AS BIGINT) AS t,
        CAST(date_diff('day', min_day, DATE '2026-02-15') - 1 AS BIGINT) AS n, CAST(coalesce(h.n_holdout, 0) AS BIGINT) AS actual
    FROM model m LEFT JOIN holdout h ON m.client_id = h.client_id
),
p AS (
    SELECT alpha, beta, gamma, delta FROM model_params
    WHERE submission_date_s3 = (SELECT max(submission_date_s3) FROM model_params WHERE submission_date_s3 <= DATE '2026-02-14')
),
ev AS (SELECT x, t, n, actual, (p.alpha + x) / (p.alpha + p.beta + n) * (SELECT sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + m) - lgamma((p.gamma) + (p.delta + n + m))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))) FROM range(1, 29) r(m)) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS predicted FROM rfn, p)
SELECT x AS frequency, CAST(count(*) AS BIGINT) AS n_clients, avg(predicted) AS mean_predicted, avg(actual) AS mean_actual
FROM ev GROUP BY x
