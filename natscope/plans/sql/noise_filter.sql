-- noise_filter: reference result with the packaged job's default parameters.
WITH scanned AS (
  SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS value, landing_file, landed_at FROM raw_lines
)
SELECT value, landing_file, landed_at FROM scanned
WHERE value <> '' AND NOT contains(value, '->10.10.10.10:53') AND NOT contains(value, '->8.8.8.8:53')
