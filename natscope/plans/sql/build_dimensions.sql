-- build_dimensions: reference result with the packaged job's default parameters.
WITH names AS (
  SELECT 'interface' AS kind, interface_in AS name, log_date FROM flow_records
  UNION ALL SELECT 'interface', interface_out, log_date FROM flow_records
  UNION ALL SELECT 'protocol', protocol, log_date FROM flow_records
  UNION ALL SELECT 'state', state, log_date FROM flow_records WHERE state IS NOT NULL
),
dims AS (SELECT DISTINCT kind, id, name FROM dim_values),
top AS (SELECT kind, max(id) AS max_id FROM dims GROUP BY kind),
new_names AS (SELECT DISTINCT kind, name FROM names n WHERE NOT EXISTS (SELECT 1 FROM dims d WHERE d.kind = n.kind AND d.name = n.name))
SELECT kind, id, name FROM dims
UNION ALL
SELECT nn.kind, CAST(COALESCE(t.max_id, 0) + row_number() OVER (PARTITION BY nn.kind ORDER BY nn.name) AS INTEGER), nn.name
FROM new_names nn LEFT JOIN top t ON t.kind = nn.kind
