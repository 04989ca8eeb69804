-- top_protocols: reference result with the packaged job's default parameters.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, protocol) AS INTEGER) AS rank, protocol AS name, count(*) AS count
FROM flow_records WHERE log_date = DATE '2026-01-05'
GROUP BY protocol
QUALIFY rank <= 10
