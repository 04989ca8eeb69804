-- approx_distinct_subscribers: reference result with the packaged job's default parameters.
SELECT log_date, CASE WHEN nat_ip_pub BETWEEN 0 AND 4294967295 THEN CAST(nat_ip_pub // 16777216 AS VARCHAR) || '.' || CAST((nat_ip_pub // 65536) % 256 AS VARCHAR) || '.' || CAST((nat_ip_pub // 256) % 256 AS VARCHAR) || '.' || CAST(nat_ip_pub % 256 AS VARCHAR) END AS ip, CAST(count(DISTINCT src_ip_priv) AS DOUBLE) AS est_subscribers
FROM flow_records WHERE nat_ip_pub IS NOT NULL
GROUP BY log_date, nat_ip_pub
