-- R/F/N per (client, bucket) over 2025-11-01..2026-02-28 with first-day dimensions and the 7-day holdout from 2026-03-01.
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
    SELECT client_id, bucket, min(day) AS min_day, max(day) AS max_day, count(DISTINCT day) AS n_days,
        first(locale ORDER BY day, locale NULLS FIRST) AS locale,
        first(normalized_channel ORDER BY day, normalized_channel NULLS FIRST) AS normalized_channel,
        first(os ORDER BY day, os NULLS FIRST) AS os,
        first(normalized_os_version ORDER BY day, normalized_os_version NULLS FIRST) AS normalized_os_version,
        first(country ORDER BY day, country NULLS FIRST) AS country
    FROM rows WHERE day >= DATE '2025-11-01' AND day < DATE '2026-03-01'
    GROUP BY client_id, bucket
),
holdout AS (
    SELECT client_id, count(DISTINCT day) AS n_holdout FROM rows
    WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-07' GROUP BY client_id
)
SELECT m.client_id, m.bucket AS sample_id,
    CAST(date_diff('day', min_day, max_day) AS BIGINT) AS recency,
    CAST(n_days - 1 AS BIGINT) AS frequency,
    CAST(date_diff('day', min_day, DATE '2026-03-01') - 1 AS BIGINT) AS n,
    max_day, min_day, locale, normalized_channel, os, normalized_os_version, country,
    CAST(coalesce(h.n_holdout, 0) AS BIGINT) AS n_holdout
FROM model m LEFT JOIN holdout h ON m.client_id = h.client_id
