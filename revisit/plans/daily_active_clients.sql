-- Per active day of the population: distinct clients that day, over the trailing 28 days, and rows.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
valid AS (SELECT * FROM parsed WHERE bucket IS NOT NULL AND day IS NOT NULL),
pop AS (SELECT client_id, day FROM valid WHERE app_name = 'Lumen' AND channel = 'release'),
days AS (SELECT day, count(DISTINCT client_id) AS dau, count(*) AS n FROM pop GROUP BY day)
SELECT d.day AS submission_date, CAST(d.dau AS BIGINT) AS dau,
    CAST((SELECT count(DISTINCT client_id) FROM pop p WHERE p.day BETWEEN d.day - INTERVAL 27 DAY AND d.day) AS BIGINT) AS mau,
    CAST(d.n AS BIGINT) AS rows
FROM days d
