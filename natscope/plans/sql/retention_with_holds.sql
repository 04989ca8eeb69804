-- retention_with_holds: reference result with the packaged job's default parameters.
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
orders AS (SELECT * FROM valid WHERE coalesce(p_num, n_num, d_num, p_port, n_port, d_port) IS NOT NULL),
old AS (
  SELECT row_number() OVER () AS row_id, * FROM flow_records
  WHERE log_date < (SELECT max(log_date) + 350 - 365 FROM flow_records)
),
held AS (
  SELECT DISTINCT f.row_id FROM orders v JOIN old f
    ON f.ts BETWEEN v.start_ts AND v.end_ts
   AND (v.p_num IS NULL OR f.src_ip_priv = v.p_num) AND (v.p_port IS NULL OR f.src_port_priv = v.p_port)
   AND (v.n_num IS NULL OR f.nat_ip_pub = v.n_num) AND (v.n_port IS NULL OR f.nat_port_pub = v.n_port)
   AND (v.d_num IS NULL OR f.dst_ip = v.d_num) AND (v.d_port IS NULL OR f.dst_port = v.d_port)
)
SELECT old.* EXCLUDE (row_id) FROM old JOIN held USING (row_id)
