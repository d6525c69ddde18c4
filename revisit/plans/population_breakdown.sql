-- Rows, distinct clients and first/last day per (app_name, channel) of rows whose day and bucket parse.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
valid AS (SELECT * FROM parsed WHERE bucket IS NOT NULL AND day IS NOT NULL)
SELECT app_name, channel, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT client_id) AS BIGINT) AS n_clients,
    min(day) AS first_day, max(day) AS last_day
FROM valid GROUP BY app_name, channel
