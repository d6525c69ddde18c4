-- Per activity day: rows, rows landing 2+ days after the day began, redelivered rows and the longest delay in whole days.
SELECT submission_date, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE ingested_at >= CAST(submission_date AS TIMESTAMP) + INTERVAL 2 DAY) AS BIGINT) AS n_late,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM clients_daily_typed t2 WHERE t2.submission_date = t.submission_date)) AS BIGINT) AS n_redelivered,
    CAST(max(floor(epoch(ingested_at - CAST(submission_date AS TIMESTAMP)) / 86400)) AS INTEGER) AS max_delay_days
FROM clients_daily_typed t GROUP BY submission_date
