-- decode_ipv4: reference result with the packaged job's default parameters.
WITH ips AS (
  SELECT src_ip_priv AS ip FROM flow_records
  UNION SELECT dst_ip FROM flow_records
  UNION SELECT nat_ip_pub FROM flow_records
)
SELECT ip, CASE WHEN ip BETWEEN 0 AND 4294967295 THEN CAST(ip // 16777216 AS VARCHAR) || '.' || CAST((ip // 65536) % 256 AS VARCHAR) || '.' || CAST((ip // 256) % 256 AS VARCHAR) || '.' || CAST(ip % 256 AS VARCHAR) END AS dotted FROM ips WHERE ip IS NOT NULL
