-- forensic_search: reference result with the packaged job's default parameters.
SELECT strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS timestamp, interface_in, interface_out, COALESCE(state, 'N/A') AS state, protocol, CASE WHEN src_ip_priv <> 0 THEN CASE WHEN src_ip_priv BETWEEN 0 AND 4294967295 THEN CAST(src_ip_priv // 16777216 AS VARCHAR) || '.' || CAST((src_ip_priv // 65536) % 256 AS VARCHAR) || '.' || CAST((src_ip_priv // 256) % 256 AS VARCHAR) || '.' || CAST(src_ip_priv % 256 AS VARCHAR) END END AS src_ip_priv, src_port_priv, CASE WHEN dst_ip <> 0 THEN CASE WHEN dst_ip BETWEEN 0 AND 4294967295 THEN CAST(dst_ip // 16777216 AS VARCHAR) || '.' || CAST((dst_ip // 65536) % 256 AS VARCHAR) || '.' || CAST((dst_ip // 256) % 256 AS VARCHAR) || '.' || CAST(dst_ip % 256 AS VARCHAR) END END AS dst_ip, dst_port, CASE WHEN COALESCE(nat_ip_pub, 0) <> 0 THEN CASE WHEN nat_ip_pub BETWEEN 0 AND 4294967295 THEN CAST(nat_ip_pub // 16777216 AS VARCHAR) || '.' || CAST((nat_ip_pub // 65536) % 256 AS VARCHAR) || '.' || CAST((nat_ip_pub // 256) % 256 AS VARCHAR) || '.' || CAST(nat_ip_pub % 256 AS VARCHAR) END ELSE 'N/A' END AS nat_ip_pub, CASE WHEN COALESCE(nat_port_pub, 0) <> 0 THEN CAST(nat_port_pub AS VARCHAR) ELSE 'N/A' END AS nat_port_pub
FROM flow_records WHERE ts BETWEEN TIMESTAMPTZ '2026-01-05 00:00:00+00' AND TIMESTAMPTZ '2026-01-05 23:59:59+00' AND nat_ip_pub = 3405803783
ORDER BY ts DESC, interface_in ASC NULLS LAST, interface_out ASC NULLS LAST, state ASC NULLS LAST, protocol ASC NULLS LAST, src_ip_priv ASC NULLS LAST, src_port_priv ASC NULLS LAST, dst_ip ASC NULLS LAST, dst_port ASC NULLS LAST, nat_ip_pub ASC NULLS LAST, nat_port_pub ASC NULLS LAST
LIMIT 1000
