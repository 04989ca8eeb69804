-- search_newest: reference result with the packaged job's default parameters.
SELECT ts, interface_in, interface_out, state, protocol, src_ip_priv, src_port_priv, dst_ip, dst_port, nat_ip_pub, nat_port_pub, log_date, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY ts DESC, interface_in ASC NULLS LAST, interface_out ASC NULLS LAST, state ASC NULLS LAST, protocol ASC NULLS LAST, src_ip_priv ASC NULLS LAST, src_port_priv ASC NULLS LAST, dst_ip ASC NULLS LAST, dst_port ASC NULLS LAST, nat_ip_pub ASC NULLS LAST, nat_port_pub ASC NULLS LAST) AS rank FROM flow_records
) WHERE rank <= 1000
