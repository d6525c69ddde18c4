-- Rows and ids that a deletion of all clients whose id's MD5 sum begins with 0 takes from the activity and a week's scores.
WITH parsed AS (
    SELECT client_id, submission_date_s3, app_name, channel, coalesce(md5(client_id) LIKE '0%', false) AS asked,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
run_dates AS (SELECT CAST(unnest(generate_series(DATE '2026-02-22', DATE '2026-02-28', INTERVAL 1 DAY)) AS DATE) AS run_date),
scored AS (
    SELECT DISTINCT run_date, client_id, bucket, asked
    FROM parsed JOIN run_dates ON day <= run_date AND day > run_date - INTERVAL 120 DAY
    WHERE app_name = 'Lumen' AND channel = 'release' AND bucket IS NOT NULL
),
stored AS (
    SELECT 'activity' AS store, submission_date_s3 AS day, client_id, asked FROM parsed
    UNION ALL
    SELECT 'predictions', strftime(run_date, '%Y-%m-%d'), client_id, asked FROM scored
)
SELECT store, day, count(*) AS n_before, count(*) FILTER (asked) AS n_erased, count(DISTINCT client_id) FILTER (asked) AS n_clients
FROM stored GROUP BY store, day HAVING count(*) FILTER (asked) > 0
