-- approx_top_destinations: reference result with the packaged job's default parameters.
SELECT log_date, CAST(rank AS INTEGER) AS rank, CASE WHEN dst_ip BETWEEN 0 AND 4294967295 THEN CAST(dst_ip // 16777216 AS VARCHAR) || '.' || CAST((dst_ip // 65536) % 256 AS VARCHAR) || '.' || CAST((dst_ip // 256) % 256 AS VARCHAR) || '.' || CAST(dst_ip % 256 AS VARCHAR) END AS ip, CAST(n AS DOUBLE) AS est_count FROM (
  SELECT log_date, dst_ip, count(*) AS n, row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, dst_ip) AS rank
  FROM flow_records WHERE NOT (dst_ip BETWEEN 167772160 AND 184549375 OR dst_ip BETWEEN 2886729728 AND 2887778303 OR dst_ip BETWEEN 3232235520 AND 3232301055 OR dst_ip BETWEEN 2130706432 AND 2147483647 OR dst_ip BETWEEN 0 AND 16777215)
  GROUP BY log_date, dst_ip
) WHERE rank <= 10
