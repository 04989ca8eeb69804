-- router_log_gaps: reference result with the packaged job's default parameters.
WITH found AS (
  SELECT landed_at, regexp_extract(value, '([A-Za-z0-9_]{3})[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{1,2})[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+))?',
                                   ['mon', 'dd', 'hh', 'mi', 'ss', 'router']) AS p
  FROM raw_lines
),
dated AS (
  SELECT p, landed_at, list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(p.mon)) AS mon
  FROM found WHERE p.router <> ''
),
timed AS (
  SELECT p.router AS router, timezone('UTC', try_strptime(printf('%04d-%02d-%02d %s:%s:%s',
           year(timezone('UTC', landed_at)) - CASE WHEN mon = 12 AND month(timezone('UTC', landed_at)) = 1 THEN 1 ELSE 0 END,
           mon, CAST(p.dd AS INTEGER), p.hh, p.mi, p.ss), '%Y-%m-%d %H:%M:%S')) AS ts
  FROM dated WHERE mon > 0 AND p.hh <= '23' AND p.mi <= '59' AND p.ss <= '59'
),
period AS (SELECT min(landed_at) AS lo, max(landed_at) AS hi FROM raw_lines),
instants AS (
  SELECT router, ts FROM timed, period WHERE ts BETWEEN lo AND hi
  UNION SELECT router, lo FROM timed, period WHERE ts IS NOT NULL
  UNION SELECT router, hi FROM timed, period WHERE ts IS NOT NULL
),
neighbours AS (SELECT router, lag(ts) OVER (PARTITION BY router ORDER BY ts) AS gap_start, ts AS gap_end FROM instants)
SELECT router, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS seconds
FROM neighbours WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
