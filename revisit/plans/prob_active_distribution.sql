-- Client rows and mean prob_mau per bucket and tenth of prob_active (1.0 in the last), empty bins included; parameters as of 2026-02-28.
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
    SELECT bucket, CAST(n_days - 1 AS BIGINT) AS x, CAST(date_diff('day', min_day, max_day) AS BIGINT) AS t,
        CAST(date_diff('day', min_day, DATE '2026-03-01') - 1 AS BIGINT) AS n
    FROM model
),
p AS (
    SELECT alpha, beta, gamma, delta FROM model_params
    WHERE submission_date_s3 = (SELECT max(submission_date_s3) FROM model_params WHERE submission_date_s3 <= DATE '2026-02-28')
),
scored AS (
    SELECT bucket, exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_active,
        1 - (exp((lgamma(p.alpha + x) + lgamma(p.beta + n + 28 - x) - lgamma((p.alpha + x) + (p.beta + n + 28 - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 28 + 0) - lgamma((p.gamma) + (p.delta + n + 28 + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n + 28) r(k))) / (exp((lgamma(p.alpha + x) + lgamma(p.beta + n - x) - lgamma((p.alpha + x) + (p.beta + n - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma) + lgamma(p.delta + n + 0) - lgamma((p.gamma) + (p.delta + n + 0))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta)))) + (SELECT coalesce(sum(exp((lgamma(p.alpha + x) + lgamma(p.beta + k - x) - lgamma((p.alpha + x) + (p.beta + k - x))) - (lgamma(p.alpha) + lgamma(p.beta) - lgamma((p.alpha) + (p.beta))) + (lgamma(p.gamma + 1) + lgamma(p.delta + k) - lgamma((p.gamma + 1) + (p.delta + k))) - (lgamma(p.gamma) + lgamma(p.delta) - lgamma((p.gamma) + (p.delta))))), 0) FROM range(t, n) r(k))) AS prob_mau
    FROM rfn, p
),
binned AS (SELECT bucket, CAST(least(floor(10 * prob_active), 9) AS INTEGER) AS bin, prob_mau FROM scored),
grid AS (SELECT DISTINCT bucket, CAST(range AS INTEGER) AS bin FROM scored, range(0, 10))
SELECT g.bucket AS sample_id, g.bin, CAST(count(b.bin) AS BIGINT) AS n_clients, avg(b.prob_mau) AS mean_prob_mau
FROM grid g LEFT JOIN binned b ON g.bucket = b.bucket AND g.bin = b.bin
GROUP BY g.bucket, g.bin
