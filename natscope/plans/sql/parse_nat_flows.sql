-- parse_nat_flows: reference result with the packaged job's default parameters.
WITH scanned AS (
  SELECT regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value, landing_file, landed_at FROM raw_lines
),
lines AS (SELECT * FROM scanned WHERE value <> ''),
flags AS (
  SELECT *, regexp_matches(value, '([A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:([^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:([^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([\pL\pN_]+)[^\n]*?([0-9.]+):([0-9]+)->([0-9.]+):([0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->([0-9.]+):([0-9]+)\)') AS has_nat, regexp_matches(value, '([A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:([^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:([^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([\pL\pN_]+)[^\n]*?([0-9.]+):([0-9]+)->([0-9.]+):([0-9]+)') AS plain_hit FROM lines
),
parsed AS (
  SELECT value, landing_file, landed_at, has_nat, has_nat OR plain_hit AS matched, CASE WHEN has_nat THEN regexp_extract(value, '([A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '([A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)', 1) END AS syslog_ts, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:([^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:([^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)', 1) END AS interface_in, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:([^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:([^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)', 1) END AS interface_out, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)', 1) END AS protocol, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?([0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?([0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)', 1) END AS src_ip_priv, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):([0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):([0-9]+)->(?:[0-9.]+):(?:[0-9]+)', 1) END AS src_port_priv, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->([0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->([0-9.]+):(?:[0-9]+)', 1) END AS dst_ip, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):([0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):(?:[0-9]+)\)', 1) WHEN matched THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):([0-9]+)', 1) END AS dst_port, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->([0-9.]+):(?:[0-9]+)\)', 1) END AS nat_ip_pub, CASE WHEN has_nat THEN regexp_extract(value, '(?:[A-Za-z0-9_]{3}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{1,2}[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+[0-9]{2}:[0-9]{2}:[0-9]{2})[^\n]*?in:(?:[^\n]+?)[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+out:(?:[^\n]+?),[^\n]*?proto[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(?:[\pL\pN_]+)[^\n]*?(?:[0-9.]+):(?:[0-9]+)->(?:[0-9.]+):(?:[0-9]+)[^\n]*?NAT[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\([^>]+->(?:[0-9.]+):([0-9]+)\)', 1) END AS nat_port_pub
  FROM (SELECT *, has_nat OR plain_hit AS matched FROM flags)
)
SELECT value, syslog_ts, interface_in, interface_out, protocol, src_ip_priv, src_port_priv, dst_ip, dst_port, nat_ip_pub, nat_port_pub, has_nat FROM parsed WHERE has_nat
