-- Each dimension's value on the first active day (smallest, nulls first) per (client, bucket).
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
SELECT client_id, bucket AS sample_id,
    first(locale ORDER BY day, locale NULLS FIRST) AS locale,
    first(normalized_channel ORDER BY day, normalized_channel NULLS FIRST) AS normalized_channel,
    first(os ORDER BY day, os NULLS FIRST) AS os,
    first(normalized_os_version ORDER BY day, normalized_os_version NULLS FIRST) AS normalized_os_version,
    first(country ORDER BY day, country NULLS FIRST) AS country
FROM rows WHERE day >= DATE '2025-11-01' AND day < DATE '2026-03-01'
GROUP BY client_id, bucket
