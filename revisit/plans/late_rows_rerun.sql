-- Run dates 2025-12-01..2026-03-31 (scored at R + 1 day 06:00, reading days R-119..R) with rows that landed after their scoring.
WITH pop AS (
    SELECT client_id, submission_date, ingested_at FROM clients_daily_typed
    WHERE app_name = 'Lumen' AND channel = 'release' AND sample_id IS NOT NULL
),
runs AS (SELECT CAST(range AS DATE) AS run_date FROM range(DATE '2025-12-01', DATE '2026-04-01', INTERVAL 1 DAY)),
late AS (
    SELECT r.run_date, p.client_id FROM runs r JOIN pop p
      ON p.submission_date BETWEEN r.run_date - INTERVAL 119 DAY AND r.run_date
     AND p.ingested_at > CAST(r.run_date AS TIMESTAMP) + INTERVAL 30 HOUR
)
SELECT run_date, CAST(count(*) AS BIGINT) AS n_late_rows, CAST(count(DISTINCT client_id) AS BIGINT) AS n_late_clients
FROM late GROUP BY run_date
