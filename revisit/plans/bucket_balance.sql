-- Rows, distinct clients and share of all distinct clients per sample bucket, 2025-11-01..2026-02-28.
WITH parsed AS (
    SELECT client_id,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day,
        app_name, channel
    FROM clients_daily
),
rows AS (
    SELECT * FROM parsed
    WHERE app_name = 'Lumen' AND channel = 'release' AND bucket IS NOT NULL
      AND day >= DATE '2025-11-01' AND day < DATE '2026-03-01'
)
SELECT bucket AS sample_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT client_id) AS BIGINT) AS n_clients,
    count(DISTINCT client_id) / (SELECT count(DISTINCT client_id) FROM rows) AS client_share
FROM rows GROUP BY bucket
