-- top_destinations: reference result with the packaged job's default parameters.
WITH cat AS (SELECT asn, org, country, base - base % size AS lo, base - base % size + size - 1 AS hi FROM (SELECT asn, org, country, (CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT)) AS base, CAST(pow(2, 32 - CAST(split_part(network, '/', 2) AS INTEGER)) AS BIGINT) AS size FROM asn_ranges) c),
top AS (
  SELECT dst_ip, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, dst_ip) AS rank
  FROM flow_records WHERE log_date = DATE '2026-01-05' AND NOT (dst_ip BETWEEN 167772160 AND 184549375 OR dst_ip BETWEEN 2886729728 AND 2887778303 OR dst_ip BETWEEN 3232235520 AND 3232301055 OR dst_ip BETWEEN 2130706432 AND 2147483647 OR dst_ip BETWEEN 0 AND 16777215)
  GROUP BY dst_ip QUALIFY rank <= 10
)
SELECT CAST(top.rank AS INTEGER) AS rank, CASE WHEN top.dst_ip BETWEEN 0 AND 4294967295 THEN CAST(top.dst_ip // 16777216 AS VARCHAR) || '.' || CAST((top.dst_ip // 65536) % 256 AS VARCHAR) || '.' || CAST((top.dst_ip // 256) % 256 AS VARCHAR) || '.' || CAST(top.dst_ip % 256 AS VARCHAR) END AS ip, top.count, CASE WHEN (top.dst_ip BETWEEN 167772160 AND 184549375 OR top.dst_ip BETWEEN 2886729728 AND 2887778303 OR top.dst_ip BETWEEN 3232235520 AND 3232301055 OR top.dst_ip BETWEEN 2130706432 AND 2147483647 OR top.dst_ip BETWEEN 0 AND 16777215) THEN 'Privado' WHEN c.lo IS NOT NULL THEN CASE WHEN COALESCE(c.asn, 0) = 0 THEN 'N/A' ELSE 'AS' || CAST(c.asn AS VARCHAR) END ELSE 'N/A' END AS asn, CASE WHEN (top.dst_ip BETWEEN 167772160 AND 184549375 OR top.dst_ip BETWEEN 2886729728 AND 2887778303 OR top.dst_ip BETWEEN 3232235520 AND 3232301055 OR top.dst_ip BETWEEN 2130706432 AND 2147483647 OR top.dst_ip BETWEEN 0 AND 16777215) THEN 'Rede Privada (RFC1918)' WHEN c.lo IS NOT NULL THEN COALESCE(c.org, 'N/A') ELSE 'IP não catalogado' END AS org, CASE WHEN (top.dst_ip BETWEEN 167772160 AND 184549375 OR top.dst_ip BETWEEN 2886729728 AND 2887778303 OR top.dst_ip BETWEEN 3232235520 AND 3232301055 OR top.dst_ip BETWEEN 2130706432 AND 2147483647 OR top.dst_ip BETWEEN 0 AND 16777215) THEN 'Local' WHEN c.lo IS NOT NULL THEN COALESCE(c.country, 'N/A') ELSE 'N/A' END AS country
FROM top LEFT JOIN cat c ON top.dst_ip BETWEEN c.lo AND c.hi
