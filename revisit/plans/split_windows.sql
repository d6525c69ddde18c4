-- Rows and distinct clients in the 120-day model window before 2026-03-01 and the 14-day holdout from it.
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
)
SELECT w."window", w.first_day, w.last_day,
    CAST((SELECT count(*) FROM rows r WHERE r.day BETWEEN w.first_day AND w.last_day) AS BIGINT) AS n_rows,
    CAST((SELECT count(DISTINCT client_id) FROM rows r WHERE r.day BETWEEN w.first_day AND w.last_day) AS BIGINT) AS n_clients
FROM (VALUES ('model', DATE '2025-11-01', DATE '2026-02-28'), ('holdout', DATE '2026-03-01', DATE '2026-03-14'))
    AS w("window", first_day, last_day)
