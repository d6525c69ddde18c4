-- R/F/N over the 120 days before 2026-02-23 with the 7-day holdout count of the client over all its buckets.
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
    FROM rows WHERE day >= DATE '2025-10-26' AND day < DATE '2026-02-23'
    GROUP BY client_id, bucket
),
holdout AS (
    SELECT client_id, count(DISTINCT day) AS n_holdout FROM rows
    WHERE day BETWEEN DATE '2026-02-23' AND DATE '2026-03-01' GROUP BY client_id
)
SELECT m.client_id, m.bucket AS sample_id,
    CAST(date_diff('day', min_day, max_day) AS BIGINT) AS recency,
    CAST(n_days - 1 AS BIGINT) AS frequency,
    CAST(date_diff('day', min_day, DATE '2026-02-23') - 1 AS BIGINT) AS n,
    CAST(coalesce(h.n_holdout, 0) AS BIGINT) AS n_holdout
FROM model m LEFT JOIN holdout h ON m.client_id = h.client_id
