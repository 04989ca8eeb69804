-- search_multi_day: reference result with the packaged job's default parameters.
SELECT ts, interface_in, interface_out, state, protocol, src_ip_priv, src_port_priv, dst_ip, dst_port, nat_ip_pub, nat_port_pub, log_date FROM flow_records WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-07 23:59:59+00' AND nat_ip_pub = 3405803783
