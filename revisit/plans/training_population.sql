-- Sampled clients and patterns before 2026-02-23 against the 50,000 minimum.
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
sampled AS (
    SELECT date_diff('day', min_day, max_day) AS t, n_days - 1 AS x, date_diff('day', min_day, DATE '2026-02-23') - 1 AS n
    FROM model WHERE CAST(('0x' || substr(md5('0:' || client_id), 1, 8)) AS UBIGINT) < 0.1 * 4294967296
),
hist AS (SELECT t, x, n, count(*) AS n_users FROM sampled GROUP BY ALL)
SELECT CAST(coalesce(sum(n_users), 0) AS BIGINT) AS n_users, CAST(count(*) AS BIGINT) AS n_patterns,
    coalesce(sum(n_users), 0) > 50000 AS passed
FROM hist
