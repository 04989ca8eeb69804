-- top_nat_ips: reference result with the packaged job's default parameters.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, nat_ip_pub) AS INTEGER) AS rank, CASE WHEN nat_ip_pub BETWEEN 0 AND 4294967295 THEN CAST(nat_ip_pub // 16777216 AS VARCHAR) || '.' || CAST((nat_ip_pub // 65536) % 256 AS VARCHAR) || '.' || CAST((nat_ip_pub // 256) % 256 AS VARCHAR) || '.' || CAST(nat_ip_pub % 256 AS VARCHAR) END AS ip, count(*) AS count
FROM flow_records WHERE log_date = DATE '2026-01-05' AND nat_ip_pub IS NOT NULL
GROUP BY nat_ip_pub
QUALIFY rank <= 10
