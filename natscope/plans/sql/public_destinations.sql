-- public_destinations: reference result with the packaged job's default parameters.
SELECT ts, interface_in, interface_out, state, protocol, src_ip_priv, src_port_priv, dst_ip, dst_port, nat_ip_pub, nat_port_pub, log_date FROM flow_records WHERE NOT (dst_ip BETWEEN 167772160 AND 184549375 OR dst_ip BETWEEN 2886729728 AND 2887778303 OR dst_ip BETWEEN 3232235520 AND 3232301055 OR dst_ip BETWEEN 2130706432 AND 2147483647 OR dst_ip BETWEEN 0 AND 16777215)
