-- nat_binding_intervals: reference result with the packaged job's default parameters.
SELECT CASE WHEN nat_ip_pub BETWEEN 0 AND 4294967295 THEN CAST(nat_ip_pub // 16777216 AS VARCHAR) || '.' || CAST((nat_ip_pub // 65536) % 256 AS VARCHAR) || '.' || CAST((nat_ip_pub // 256) % 256 AS VARCHAR) || '.' || CAST(nat_ip_pub % 256 AS VARCHAR) END AS nat_ip_pub, nat_port_pub, CASE WHEN src_ip_priv BETWEEN 0 AND 4294967295 THEN CAST(src_ip_priv // 16777216 AS VARCHAR) || '.' || CAST((src_ip_priv // 65536) % 256 AS VARCHAR) || '.' || CAST((src_ip_priv // 256) % 256 AS VARCHAR) || '.' || CAST(src_ip_priv % 256 AS VARCHAR) END AS src_ip_priv,
  min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS flows
FROM flow_records
WHERE nat_ip_pub IS NOT NULL AND nat_port_pub IS NOT NULL AND nat_port_pub <> 0
GROUP BY nat_ip_pub, nat_port_pub, src_ip_priv
