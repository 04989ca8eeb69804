-- asn_enrich: reference result with the packaged job's default parameters.
WITH cat AS (SELECT asn, org, country, base - base % size AS lo, base - base % size + size - 1 AS hi FROM (SELECT asn, org, country, (CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT)) AS base, CAST(pow(2, 32 - CAST(split_part(network, '/', 2) AS INTEGER)) AS BIGINT) AS size FROM asn_ranges) c),
ips AS (SELECT DISTINCT dst_ip AS ip FROM flow_records)
SELECT CASE WHEN ips.ip BETWEEN 0 AND 4294967295 THEN CAST(ips.ip // 16777216 AS VARCHAR) || '.' || CAST((ips.ip // 65536) % 256 AS VARCHAR) || '.' || CAST((ips.ip // 256) % 256 AS VARCHAR) || '.' || CAST(ips.ip % 256 AS VARCHAR) END AS ip, CASE WHEN (ips.ip BETWEEN 167772160 AND 184549375 OR ips.ip BETWEEN 2886729728 AND 2887778303 OR ips.ip BETWEEN 3232235520 AND 3232301055 OR ips.ip BETWEEN 2130706432 AND 2147483647 OR ips.ip BETWEEN 0 AND 16777215) THEN 'Privado' WHEN c.lo IS NOT NULL THEN CASE WHEN COALESCE(c.asn, 0) = 0 THEN 'N/A' ELSE 'AS' || CAST(c.asn AS VARCHAR) END ELSE 'N/A' END AS asn, CASE WHEN (ips.ip BETWEEN 167772160 AND 184549375 OR ips.ip BETWEEN 2886729728 AND 2887778303 OR ips.ip BETWEEN 3232235520 AND 3232301055 OR ips.ip BETWEEN 2130706432 AND 2147483647 OR ips.ip BETWEEN 0 AND 16777215) THEN 'Rede Privada (RFC1918)' WHEN c.lo IS NOT NULL THEN COALESCE(c.org, 'N/A') ELSE 'IP não catalogado' END AS org, CASE WHEN (ips.ip BETWEEN 167772160 AND 184549375 OR ips.ip BETWEEN 2886729728 AND 2887778303 OR ips.ip BETWEEN 3232235520 AND 3232301055 OR ips.ip BETWEEN 2130706432 AND 2147483647 OR ips.ip BETWEEN 0 AND 16777215) THEN 'Local' WHEN c.lo IS NOT NULL THEN COALESCE(c.country, 'N/A') ELSE 'N/A' END AS country,
  CASE WHEN ips.ip IS NULL THEN NULL WHEN (ips.ip BETWEEN 167772160 AND 184549375 OR ips.ip BETWEEN 2886729728 AND 2887778303 OR ips.ip BETWEEN 3232235520 AND 3232301055 OR ips.ip BETWEEN 2130706432 AND 2147483647 OR ips.ip BETWEEN 0 AND 16777215) THEN 'local' ELSE 'maxmind' END AS source
FROM ips LEFT JOIN cat c ON ips.ip BETWEEN c.lo AND c.hi
