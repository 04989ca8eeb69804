-- flow_range_scan: reference result with the packaged job's default parameters.
SELECT ts, interface_in, interface_out, state, protocol, src_ip_priv, src_port_priv, dst_ip, dst_port, nat_ip_pub, nat_port_pub, log_date FROM flow_records WHERE log_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-07'
