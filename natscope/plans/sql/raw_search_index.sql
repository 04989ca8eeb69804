-- raw_search_index: reference result with the packaged job's default parameters.
WITH lines AS (
  SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS value, landing_file FROM raw_lines
),
texts AS (
  SELECT landing_file, unnest(list_distinct(list_transform(range(1, length(value) - 1), lambda i: substring(value, i, 3)))) AS text
  FROM lines WHERE length(value) >= 3
)
SELECT text, count(DISTINCT landing_file) AS files, count(*) AS lines FROM texts GROUP BY text
