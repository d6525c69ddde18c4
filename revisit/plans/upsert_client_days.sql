-- Per (client, bucket, day) of warehouse rows with a bucket: the latest delivery (ties: smallest values, nulls first) and the rows received.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, sample_id, submission_date) AS n_versions,
        row_number() OVER (
            PARTITION BY client_id, sample_id, submission_date
            ORDER BY ingested_at DESC, app_name NULLS FIRST, channel NULLS FIRST, locale NULLS FIRST,
                normalized_channel NULLS FIRST, os NULLS FIRST, normalized_os_version NULLS FIRST, country NULLS FIRST
        ) AS rn
    FROM clients_daily_typed WHERE sample_id IS NOT NULL
)
SELECT client_id, sample_id, submission_date, app_name, channel, locale, normalized_channel, os, normalized_os_version, country,
    ingested_at, CAST(n_versions AS BIGINT) AS n_versions
FROM ranked WHERE rn = 1
