-- Rows per validation outcome: first failed rule, outside the population, exact repeats, repeated client-days, total.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
valid AS (SELECT * FROM parsed WHERE bucket IS NOT NULL AND day IS NOT NULL),
tagged AS (
    SELECT *, CASE WHEN day IS NULL THEN 'bad_date' WHEN bucket IS NULL THEN 'bad_sample_id'
        WHEN NOT coalesce(regexp_full_match(client_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)
        THEN 'bad_client_id' END AS rule,
        coalesce(app_name = 'Lumen' AND channel = 'release', false) AS in_pop
    FROM parsed
)
SELECT 'bad_date' AS "check", CAST(count(*) FILTER (WHERE rule = 'bad_date') AS BIGINT) AS n_rows FROM tagged
UNION ALL SELECT 'bad_sample_id', CAST(count(*) FILTER (WHERE rule = 'bad_sample_id') AS BIGINT) FROM tagged
UNION ALL SELECT 'bad_client_id', CAST(count(*) FILTER (WHERE rule = 'bad_client_id') AS BIGINT) FROM tagged
UNION ALL SELECT 'outside_population', CAST(count(*) FILTER (WHERE rule IS NULL AND NOT in_pop) AS BIGINT) FROM tagged
UNION ALL SELECT 'exact_repeats', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clients_daily)) AS BIGINT) FROM clients_daily
UNION ALL SELECT 'repeated_client_days', CAST(count(*) - count(DISTINCT (client_id, bucket, day)) AS BIGINT)
    FROM tagged WHERE rule IS NULL AND in_pop
UNION ALL SELECT 'total_rows', CAST(count(*) AS BIGINT) FROM clients_daily
