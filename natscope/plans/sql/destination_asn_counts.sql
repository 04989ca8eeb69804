-- destination_asn_counts: reference result with the packaged job's default parameters.
WITH cat AS (SELECT asn, org, country, base - base % size AS lo, base - base % size + size - 1 AS hi FROM (SELECT asn, org, country, (CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT)) AS base, CAST(pow(2, 32 - CAST(split_part(network, '/', 2) AS INTEGER)) AS BIGINT) AS size FROM asn_ranges) c),
per_ip AS (SELECT log_date, dst_ip, count(*) AS n FROM flow_records WHERE NOT (dst_ip BETWEEN 167772160 AND 184549375 OR dst_ip BETWEEN 2886729728 AND 2887778303 OR dst_ip BETWEEN 3232235520 AND 3232301055 OR dst_ip BETWEEN 2130706432 AND 2147483647 OR dst_ip BETWEEN 0 AND 16777215) GROUP BY log_date, dst_ip),
labelled AS (SELECT per_ip.log_date, per_ip.n, CASE WHEN (per_ip.dst_ip BETWEEN 167772160 AND 184549375 OR per_ip.dst_ip BETWEEN 2886729728 AND 2887778303 OR per_ip.dst_ip BETWEEN 3232235520 AND 3232301055 OR per_ip.dst_ip BETWEEN 2130706432 AND 2147483647 OR per_ip.dst_ip BETWEEN 0 AND 16777215) THEN 'Privado' WHEN c.lo IS NOT NULL THEN CASE WHEN COALESCE(c.asn, 0) = 0 THEN 'N/A' ELSE 'AS' || CAST(c.asn AS VARCHAR) END ELSE 'N/A' END AS asn, CASE WHEN (per_ip.dst_ip BETWEEN 167772160 AND 184549375 OR per_ip.dst_ip BETWEEN 2886729728 AND 2887778303 OR per_ip.dst_ip BETWEEN 3232235520 AND 3232301055 OR per_ip.dst_ip BETWEEN 2130706432 AND 2147483647 OR per_ip.dst_ip BETWEEN 0 AND 16777215) THEN 'Rede Privada (RFC1918)' WHEN c.lo IS NOT NULL THEN COALESCE(c.org, 'N/A') ELSE 'IP não catalogado' END AS org, CASE WHEN (per_ip.dst_ip BETWEEN 167772160 AND 184549375 OR per_ip.dst_ip BETWEEN 2886729728 AND 2887778303 OR per_ip.dst_ip BETWEEN 3232235520 AND 3232301055 OR per_ip.dst_ip BETWEEN 2130706432 AND 2147483647 OR per_ip.dst_ip BETWEEN 0 AND 16777215) THEN 'Local' WHEN c.lo IS NOT NULL THEN COALESCE(c.country, 'N/A') ELSE 'N/A' END AS country FROM per_ip LEFT JOIN cat c ON per_ip.dst_ip BETWEEN c.lo AND c.hi)
SELECT log_date, asn, org, CAST(sum(n) AS BIGINT) AS flows, count(*) AS destinations
FROM labelled GROUP BY log_date, asn, org
