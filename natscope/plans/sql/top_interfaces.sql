-- top_interfaces: reference result with the packaged job's default parameters.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, interface_in) AS INTEGER) AS rank, interface_in AS name, count(*) AS count
FROM flow_records WHERE log_date = DATE '2026-01-05'
GROUP BY interface_in
QUALIFY rank <= 10
