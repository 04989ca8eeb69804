-- available_dates: reference result with the packaged job's default parameters.
SELECT log_date, CAST(row_number() OVER (ORDER BY log_date DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT log_date FROM flow_records)
