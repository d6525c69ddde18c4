-- The parameter row with the newest date on or before 2026-02-28.
SELECT submission_date_s3, alpha, beta, gamma, delta FROM model_params
WHERE submission_date_s3 <= DATE '2026-02-28' ORDER BY submission_date_s3 DESC LIMIT 1
