-- For each day 2025-01-01..2026-03-31, the newest parameter row dated on or before it.
SELECT CAST(d.run_date AS DATE) AS run_date, p.submission_date_s3 AS params_date, p.alpha, p.beta, p.gamma, p.delta
FROM (SELECT range AS run_date FROM range(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 DAY)) d
JOIN model_params p ON p.submission_date_s3 = (
    SELECT max(submission_date_s3) FROM model_params q WHERE q.submission_date_s3 <= CAST(d.run_date AS DATE)
)
