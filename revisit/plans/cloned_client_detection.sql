-- Client ids with at least 5 rows on some day, with rows, days, most rows a day and most countries a day.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
valid AS (SELECT * FROM parsed WHERE bucket IS NOT NULL AND day IS NOT NULL),
per_day AS (SELECT client_id, day, count(*) AS r, count(DISTINCT country) AS c FROM valid GROUP BY client_id, day)
SELECT client_id, CAST(sum(r) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_days,
    CAST(max(r) AS BIGINT) AS max_rows_per_day, CAST(max(c) AS BIGINT) AS max_countries_per_day
FROM per_day GROUP BY client_id HAVING max(r) >= 5
