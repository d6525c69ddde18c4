-- Population rows 2025-11-01 <= day < 2026-03-01 from the typed form; rows without a bucket dropped.
SELECT client_id, sample_id, submission_date, locale, normalized_channel, os, normalized_os_version, country
FROM clients_daily_typed
WHERE app_name = 'Lumen' AND channel = 'release' AND sample_id BETWEEN 0 AND 99
  AND submission_date >= DATE '2025-11-01' AND submission_date < DATE '2026-03-01'
