-- R/F/N over 2025-11-01..2026-02-28 built from GB rows only.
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
    FROM rows WHERE day >= DATE '2025-11-01' AND day < DATE '2026-03-01' AND country = 'GB'
    GROUP BY client_id, bucket
)
SELECT client_id, bucket AS sample_id,
    CAST(date_diff('day', min_day, max_day) AS BIGINT) AS recency,
    CAST(n_days - 1 AS BIGINT) AS frequency,
    CAST(date_diff('day', min_day, DATE '2026-03-01') - 1 AS BIGINT) AS n,
    max_day, min_day
FROM model
