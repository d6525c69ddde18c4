-- Per dimension: client rows in the window before 2026-03-01, those with 2+ distinct non-null values, those with a null.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
valid AS (SELECT * FROM parsed WHERE bucket IS NOT NULL AND day IS NOT NULL),
w AS (SELECT * FROM valid WHERE app_name = 'Lumen' AND channel = 'release' AND day >= DATE '2025-11-01' AND day < DATE '2026-03-01'),
per AS (
    SELECT client_id, bucket,
        count(DISTINCT locale) >= 2 AS c1, bool_or(locale IS NULL) AS n1,
        count(DISTINCT normalized_channel) >= 2 AS c2, bool_or(normalized_channel IS NULL) AS n2,
        count(DISTINCT os) >= 2 AS c3, bool_or(os IS NULL) AS n3,
        count(DISTINCT normalized_os_version) >= 2 AS c4, bool_or(normalized_os_version IS NULL) AS n4,
        count(DISTINCT country) >= 2 AS c5, bool_or(country IS NULL) AS n5
    FROM w GROUP BY client_id, bucket
)
SELECT 'locale' AS dimension, CAST(count(*) AS BIGINT) AS n_clients, CAST(count(*) FILTER (WHERE c1) AS BIGINT) AS n_changed, CAST(count(*) FILTER (WHERE n1) AS BIGINT) AS n_with_null FROM per
UNION ALL SELECT 'normalized_channel', count(*), count(*) FILTER (WHERE c2), count(*) FILTER (WHERE n2) FROM per
UNION ALL SELECT 'os', count(*), count(*) FILTER (WHERE c3), count(*) FILTER (WHERE n3) FROM per
UNION ALL SELECT 'normalized_os_version', count(*), count(*) FILTER (WHERE c4), count(*) FILTER (WHERE n4) FROM per
UNION ALL SELECT 'country', count(*), count(*) FILTER (WHERE c5), count(*) FILTER (WHERE n5) FROM per
