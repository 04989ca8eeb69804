-- search_total: reference result with the packaged job's default parameters.
SELECT count(*) AS total_count, CAST(ceil(count(*) / 100.0) AS INTEGER) AS total_pages
FROM flow_records WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-07 23:59:59+00' AND nat_ip_pub = 3405803783
