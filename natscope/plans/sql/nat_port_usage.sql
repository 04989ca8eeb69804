-- nat_port_usage: reference result with the packaged job's default parameters.
WITH per_port AS (
  SELECT log_date, nat_ip_pub, nat_port_pub, count(*) AS n FROM flow_records WHERE nat_ip_pub IS NOT NULL
  GROUP BY log_date, nat_ip_pub, nat_port_pub
)
SELECT log_date, CASE WHEN nat_ip_pub BETWEEN 0 AND 4294967295 THEN CAST(nat_ip_pub // 16777216 AS VARCHAR) || '.' || CAST((nat_ip_pub // 65536) % 256 AS VARCHAR) || '.' || CAST((nat_ip_pub // 256) % 256 AS VARCHAR) || '.' || CAST(nat_ip_pub % 256 AS VARCHAR) END AS ip, CAST(sum(n) AS BIGINT) AS flows,
  count(*) FILTER (WHERE nat_port_pub IS NOT NULL AND nat_port_pub <> 0) AS ports
FROM per_port GROUP BY log_date, nat_ip_pub
