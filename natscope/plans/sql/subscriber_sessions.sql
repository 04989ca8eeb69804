-- subscriber_sessions: reference result with the packaged job's default parameters.
WITH t AS (
  SELECT nat_ip_pub, nat_port_pub, src_ip_priv, ts,
    CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000 THEN 1 ELSE 0 END AS new_session
  FROM flow_records
  WHERE nat_ip_pub IS NOT NULL AND nat_port_pub IS NOT NULL AND nat_port_pub <> 0
  WINDOW w AS (PARTITION BY nat_ip_pub, nat_port_pub, src_ip_priv ORDER BY ts)
),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY nat_ip_pub, nat_port_pub, src_ip_priv ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM t
)
SELECT CASE WHEN nat_ip_pub BETWEEN 0 AND 4294967295 THEN CAST(nat_ip_pub // 16777216 AS VARCHAR) || '.' || CAST((nat_ip_pub // 65536) % 256 AS VARCHAR) || '.' || CAST((nat_ip_pub // 256) % 256 AS VARCHAR) || '.' || CAST(nat_ip_pub % 256 AS VARCHAR) END AS nat_ip_pub, nat_port_pub, CASE WHEN src_ip_priv BETWEEN 0 AND 4294967295 THEN CAST(src_ip_priv // 16777216 AS VARCHAR) || '.' || CAST((src_ip_priv // 65536) % 256 AS VARCHAR) || '.' || CAST((src_ip_priv // 256) % 256 AS VARCHAR) || '.' || CAST(src_ip_priv % 256 AS VARCHAR) END AS src_ip_priv,
  CAST(session AS INTEGER) AS session, min(ts) AS session_start, max(ts) AS session_end, count(*) AS flows
FROM s GROUP BY nat_ip_pub, nat_port_pub, src_ip_priv, session
