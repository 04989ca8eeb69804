-- raw_log_scan: reference result with the packaged job's default parameters.
SELECT value, landing_file, landed_at FROM (
  SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS value, landing_file, landed_at FROM raw_lines
) WHERE value <> ''
