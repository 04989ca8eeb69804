-- retention: reference result with the packaged job's default parameters.
SELECT log_date, count(*) AS rows FROM flow_records
WHERE log_date < DATE '2026-01-15' - INTERVAL 365 DAY
GROUP BY log_date
