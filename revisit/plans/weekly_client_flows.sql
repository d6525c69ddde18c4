-- New, retained, returned and lapsed clients of each week.
WITH parsed AS (
    SELECT client_id, app_name, channel,
        CASE WHEN regexp_full_match(sample_id, '[0-9]{1,9}') AND TRY_CAST(sample_id AS INTEGER) BETWEEN 0 AND 99
             THEN TRY_CAST(sample_id AS INTEGER) END AS sample_id,
        CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}')
             THEN CAST(try_strptime(submission_date_s3, '%Y%m%d') AS DATE) END AS day
    FROM clients_daily
),
pop AS (
    SELECT DISTINCT client_id, sample_id, day FROM parsed
    WHERE sample_id IS NOT NULL AND day IS NOT NULL AND app_name = 'Lumen' AND channel = 'release'
),
active AS (
    SELECT DISTINCT client_id, CAST(date_diff('day', DATE '2025-09-01', day) // 7 AS INTEGER) AS week FROM pop
    WHERE day BETWEEN DATE '2025-09-01' AND DATE '2026-03-29'
),
firsts AS (SELECT client_id, min(week) AS cohort FROM active GROUP BY client_id),
flows AS (
    SELECT a.week, f.cohort = a.week AS is_new, b.client_id IS NOT NULL AS was_active
    FROM active a JOIN firsts f USING (client_id) LEFT JOIN active b ON b.client_id = a.client_id AND b.week = a.week - 1
),
gone AS (
    SELECT a.week + 1 AS week, count(*) AS n FROM active a
    WHERE NOT EXISTS (SELECT 1 FROM active b WHERE b.client_id = a.client_id AND b.week = a.week + 1) GROUP BY ALL
)
SELECT CAST(DATE '2025-09-01' + CAST(w.week AS INTEGER) * 7 AS DATE) AS week_start,
    count(f.week) AS active_clients,
    count(*) FILTER (f.is_new) AS new_clients,
    count(*) FILTER (f.was_active) AS retained_clients,
    count(*) FILTER (NOT f.is_new AND NOT f.was_active) AS returned_clients,
    coalesce(any_value(g.n), 0) AS lapsed_clients
FROM range(30) w(week) LEFT JOIN flows f ON f.week = w.week LEFT JOIN gone g ON g.week = w.week
GROUP BY w.week
