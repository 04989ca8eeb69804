-- decode_flows: reference result with the packaged job's default parameters.
WITH dims AS (SELECT DISTINCT kind, id, name FROM dim_values)
SELECT f.ts, f.interface_in, f.interface_out, st.name AS state, f.protocol,
  f.src_ip_priv, f.src_port_priv, f.dst_ip, f.dst_port, f.nat_ip_pub, f.nat_port_pub, f.log_date
FROM flow_records f
JOIN dims ii ON ii.kind = 'interface' AND ii.name = f.interface_in
JOIN dims io ON io.kind = 'interface' AND io.name = f.interface_out
JOIN dims pr ON pr.kind = 'protocol' AND pr.name = f.protocol
LEFT JOIN dims st ON st.kind = 'state' AND st.name = f.state
