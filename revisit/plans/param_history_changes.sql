-- Relative change of each parameter from the previous fit date present.
SELECT submission_date_s3, prev_date, CAST(date_diff('day', prev_date, submission_date_s3) AS INTEGER) AS days_between,
    (alpha - pa) / pa AS change_alpha, (beta - pb) / pb AS change_beta, (gamma - pg) / pg AS change_gamma, (delta - pd) / pd AS change_delta
FROM (
    SELECT *, lag(submission_date_s3) OVER w AS prev_date, lag(alpha) OVER w AS pa, lag(beta) OVER w AS pb,
        lag(gamma) OVER w AS pg, lag(delta) OVER w AS pd
    FROM model_params WINDOW w AS (ORDER BY submission_date_s3)
)
WHERE prev_date IS NOT NULL
