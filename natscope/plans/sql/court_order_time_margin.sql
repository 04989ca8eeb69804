-- court_order_time_margin: reference result with the packaged job's default parameters.
WITH req AS (
  SELECT request_id, start_ts, end_ts,
    NULLIF(trim(private_ip, ' \t\n\r\v\f'), '') AS p_ip, private_port AS p_port,
    NULLIF(trim(public_ip, ' \t\n\r\v\f'), '') AS n_ip, public_port AS n_port,
    NULLIF(trim(dest_ip, ' \t\n\r\v\f'), '') AS d_ip, dest_port AS d_port
  FROM search_requests
),
enc AS (
  SELECT *,
    CASE WHEN regexp_full_match(p_ip, '(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})') THEN (CAST(split_part(p_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(p_ip, '.', 2) AS BIGINT) * 65536 + CAST(split_part(p_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(p_ip, '.', 4) AS BIGINT)) END AS p_num,
    CASE WHEN regexp_full_match(n_ip, '(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})') THEN (CAST(split_part(n_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(n_ip, '.', 2) AS BIGINT) * 65536 + CAST(split_part(n_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(n_ip, '.', 4) AS BIGINT)) END AS n_num,
    CASE WHEN regexp_full_match(d_ip, '(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})') THEN (CAST(split_part(d_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(d_ip, '.', 2) AS BIGINT) * 65536 + CAST(split_part(d_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(d_ip, '.', 4) AS BIGINT)) END AS d_num
  FROM req
),
valid AS (
  SELECT * FROM enc
  WHERE start_ts <= end_ts
    AND (p_ip IS NULL OR (p_num IS NOT NULL AND p_num <= 4294967295 AND list_max(list_transform(string_split(p_ip, '.'), lambda x: CAST(x AS BIGINT))) <= 255))
    AND (n_ip IS NULL OR (n_num IS NOT NULL AND list_max(list_transform(string_split(n_ip, '.'), lambda x: CAST(x AS BIGINT))) <= 255))
    AND (d_ip IS NULL OR (d_num IS NOT NULL AND list_max(list_transform(string_split(d_ip, '.'), lambda x: CAST(x AS BIGINT))) <= 255))
),
orders AS (SELECT * FROM valid WHERE n_num IS NOT NULL AND n_port <> 0),
uses AS (
  SELECT v.request_id, f.src_ip_priv,
    min(greatest(epoch_us(v.start_ts) - epoch_us(f.ts), epoch_us(f.ts) - epoch_us(v.end_ts), 0)) AS away
  FROM orders v JOIN flow_records f ON f.nat_ip_pub = v.n_num AND f.nat_port_pub = v.n_port
  GROUP BY ALL
),
nearest AS (
  SELECT * FROM uses WHERE away > 0
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY away, src_ip_priv) = 1
)
SELECT o.request_id, (SELECT count(*) FROM uses u WHERE u.request_id = o.request_id AND u.away = 0) AS subscribers,
  n.away // 1000000 AS margin_seconds,
  CASE WHEN n.src_ip_priv IS NOT NULL THEN concat_ws('.', n.src_ip_priv // 16777216, (n.src_ip_priv // 65536) % 256, (n.src_ip_priv // 256) % 256, n.src_ip_priv % 256) END AS nearest
FROM orders o LEFT JOIN nearest n USING (request_id)
