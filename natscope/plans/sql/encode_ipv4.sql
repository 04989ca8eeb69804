-- encode_ipv4: reference result with the packaged job's default parameters.
WITH f AS (
  SELECT request_id, 'private_ip' AS field, private_ip AS text FROM search_requests WHERE private_ip IS NOT NULL
  UNION ALL SELECT request_id, 'public_ip', public_ip FROM search_requests WHERE public_ip IS NOT NULL
  UNION ALL SELECT request_id, 'dest_ip', dest_ip FROM search_requests WHERE dest_ip IS NOT NULL
)
SELECT request_id, field, text,
  CASE WHEN regexp_full_match(text, '(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})')
        AND CAST(split_part(text, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(text, '.', 2) AS BIGINT) <= 255
        AND CAST(split_part(text, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(text, '.', 4) AS BIGINT) <= 255
  THEN (CAST(split_part(text, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(text, '.', 2) AS BIGINT) * 65536 + CAST(split_part(text, '.', 3) AS BIGINT) * 256 + CAST(split_part(text, '.', 4) AS BIGINT)) END AS ip
FROM f
