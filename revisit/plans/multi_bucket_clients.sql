-- Client ids with rows under two or more buckets.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS bucket,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
valid AS (SELECT * FROM parsed WHERE bucket IS NOT NULL AND day IS NOT NULL)
SELECT client_id, CAST(count(DISTINCT bucket) AS BIGINT) AS n_buckets, list_sort(list_distinct(list(bucket))) AS buckets,
    CAST(count(*) AS BIGINT) AS n_rows
FROM valid GROUP BY client_id HAVING count(DISTINCT bucket) >= 2
