-- daily_report: reference result with the packaged job's default parameters.
WITH cat AS (SELECT asn, org, country, base - base % size AS lo, base - base % size + size - 1 AS hi FROM (SELECT asn, org, country, (CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT)) AS base, CAST(pow(2, 32 - CAST(split_part(network, '/', 2) AS INTEGER)) AS BIGINT) AS size FROM asn_ranges) c),
days AS (SELECT * FROM flow_records WHERE log_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-07'),
p AS (SELECT log_date, 'protocols' AS section, protocol AS key, count(*) AS count,
        row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, protocol) AS rank
      FROM days GROUP BY log_date, protocol QUALIFY rank <= 10),
i AS (SELECT log_date, 'interfaces' AS section, interface_in AS key, count(*) AS count,
        row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, interface_in) AS rank
      FROM days GROUP BY log_date, interface_in QUALIFY rank <= 10),
t AS (SELECT log_date, 'timeline' AS section, lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS key, count(*) AS count,
        row_number() OVER (PARTITION BY log_date ORDER BY h) AS rank
      FROM (SELECT log_date, hour(timezone('UTC', ts)) AS h FROM days) GROUP BY log_date, h),
n AS (SELECT log_date, 'nat_ips' AS section, CASE WHEN nat_ip_pub BETWEEN 0 AND 4294967295 THEN CAST(nat_ip_pub // 16777216 AS VARCHAR) || '.' || CAST((nat_ip_pub // 65536) % 256 AS VARCHAR) || '.' || CAST((nat_ip_pub // 256) % 256 AS VARCHAR) || '.' || CAST(nat_ip_pub % 256 AS VARCHAR) END AS key, count(*) AS count,
        row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, nat_ip_pub) AS rank
      FROM days WHERE nat_ip_pub IS NOT NULL GROUP BY log_date, nat_ip_pub QUALIFY rank <= 10),
d AS (SELECT log_date, dst_ip, count(*) AS count,
        row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, dst_ip) AS rank
      FROM days WHERE NOT (dst_ip BETWEEN 167772160 AND 184549375 OR dst_ip BETWEEN 2886729728 AND 2887778303 OR dst_ip BETWEEN 3232235520 AND 3232301055 OR dst_ip BETWEEN 2130706432 AND 2147483647 OR dst_ip BETWEEN 0 AND 16777215) GROUP BY log_date, dst_ip QUALIFY rank <= 10)
SELECT log_date, section, CAST(rank AS INTEGER) AS rank, key, count, NULL::VARCHAR AS asn, NULL::VARCHAR AS org, NULL::VARCHAR AS country FROM p
UNION ALL SELECT log_date, section, CAST(rank AS INTEGER), key, count, NULL, NULL, NULL FROM i
UNION ALL SELECT log_date, section, CAST(rank AS INTEGER), key, count, NULL, NULL, NULL FROM t
UNION ALL SELECT log_date, section, CAST(rank AS INTEGER), key, count, NULL, NULL, NULL FROM n
UNION ALL SELECT d.log_date, 'destinations', CAST(d.rank AS INTEGER), CASE WHEN d.dst_ip BETWEEN 0 AND 4294967295 THEN CAST(d.dst_ip // 16777216 AS VARCHAR) || '.' || CAST((d.dst_ip // 65536) % 256 AS VARCHAR) || '.' || CAST((d.dst_ip // 256) % 256 AS VARCHAR) || '.' || CAST(d.dst_ip % 256 AS VARCHAR) END, d.count, CASE WHEN (d.dst_ip BETWEEN 167772160 AND 184549375 OR d.dst_ip BETWEEN 2886729728 AND 2887778303 OR d.dst_ip BETWEEN 3232235520 AND 3232301055 OR d.dst_ip BETWEEN 2130706432 AND 2147483647 OR d.dst_ip BETWEEN 0 AND 16777215) THEN 'Privado' WHEN c.lo IS NOT NULL THEN CASE WHEN COALESCE(c.asn, 0) = 0 THEN 'N/A' ELSE 'AS' || CAST(c.asn AS VARCHAR) END ELSE 'N/A' END, CASE WHEN (d.dst_ip BETWEEN 167772160 AND 184549375 OR d.dst_ip BETWEEN 2886729728 AND 2887778303 OR d.dst_ip BETWEEN 3232235520 AND 3232301055 OR d.dst_ip BETWEEN 2130706432 AND 2147483647 OR d.dst_ip BETWEEN 0 AND 16777215) THEN 'Rede Privada (RFC1918)' WHEN c.lo IS NOT NULL THEN COALESCE(c.org, 'N/A') ELSE 'IP não catalogado' END, CASE WHEN (d.dst_ip BETWEEN 167772160 AND 184549375 OR d.dst_ip BETWEEN 2886729728 AND 2887778303 OR d.dst_ip BETWEEN 3232235520 AND 3232301055 OR d.dst_ip BETWEEN 2130706432 AND 2147483647 OR d.dst_ip BETWEEN 0 AND 16777215) THEN 'Local' WHEN c.lo IS NOT NULL THEN COALESCE(c.country, 'N/A') ELSE 'N/A' END
  FROM d LEFT JOIN cat c ON d.dst_ip BETWEEN c.lo AND c.hi
