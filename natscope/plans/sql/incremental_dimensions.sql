-- incremental_dimensions: reference result with the packaged job's default parameters.
WITH names AS (
  SELECT 'interface' AS kind, interface_in AS name, log_date FROM flow_records
  UNION ALL SELECT 'interface', interface_out, log_date FROM flow_records
  UNION ALL SELECT 'protocol', protocol, log_date FROM flow_records
  UNION ALL SELECT 'state', state, log_date FROM flow_records WHERE state IS NOT NULL
),
dims AS (SELECT DISTINCT kind, id, name FROM dim_values),
top AS (SELECT kind, max(id) AS max_id FROM dims GROUP BY kind),
firsts AS (SELECT kind, name, min(log_date) AS first_date FROM names n
           WHERE NOT EXISTS (SELECT 1 FROM dims d WHERE d.kind = n.kind AND d.name = n.name) GROUP BY kind, name)
SELECT kind, id, name, NULL::DATE AS first_date FROM dims
UNION ALL
SELECT f.kind, CAST(COALESCE(t.max_id, 0) + row_number() OVER (PARTITION BY f.kind ORDER BY f.first_date, f.name) AS INTEGER), f.name, f.first_date
FROM firsts f LEFT JOIN top t ON t.kind = f.kind
