-- Of the clients first seen in a week, those active in each later week.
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
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort),
counts AS (SELECT cohort, week, count(*) AS n FROM active JOIN firsts USING (client_id) GROUP BY cohort, week)
SELECT CAST(DATE '2025-09-01' + s.cohort * 7 AS DATE) AS cohort_week, CAST(w.week - s.cohort AS INTEGER) AS week_number,
    s.size AS cohort_size, coalesce(c.n, 0) AS active_clients, coalesce(c.n, 0) / s.size AS retention
FROM sizes s
JOIN range(30) w(week) ON w.week >= s.cohort
LEFT JOIN counts c ON c.cohort = s.cohort AND c.week = w.week
