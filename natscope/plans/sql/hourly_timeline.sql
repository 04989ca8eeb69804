-- hourly_timeline: reference result with the packaged job's default parameters.
SELECT lpad(CAST(hour(timezone('UTC', ts)) AS VARCHAR), 2, '0') || ':00' AS hour, count(*) AS count
FROM flow_records WHERE log_date = DATE '2026-01-05'
GROUP BY 1
