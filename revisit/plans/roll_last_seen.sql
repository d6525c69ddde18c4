-- The last 28 days of activity of each client on each day, recounted from the activity.
WITH parsed AS (
    SELECT client_id, app_name, channel,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS sample_id,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
pop AS (
    SELECT DISTINCT client_id, sample_id, day FROM parsed
    WHERE sample_id IS NOT NULL AND day IS NOT NULL AND app_name = 'Lumen' AND channel = 'release'
),
days AS (SELECT CAST(DATE '2026-02-22' + CAST(i AS INTEGER) AS DATE) AS d FROM range(7) r(i))
SELECT d AS submission_date, client_id, sample_id,
    CAST(sum(CAST(1 AS BIGINT) << CAST(date_diff('day', day, d) AS BIGINT)) AS BIGINT) AS days_seen,
    CAST(min(date_diff('day', day, d)) AS INTEGER) AS days_since_seen,
    CAST(count(*) FILTER (date_diff('day', day, d) < 7) AS INTEGER) AS active_days_7,
    CAST(count(*) AS INTEGER) AS active_days_28
FROM days JOIN pop ON day BETWEEN d - INTERVAL 27 DAY AND d
GROUP BY d, client_id, sample_id
