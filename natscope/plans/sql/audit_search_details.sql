-- audit_search_details: reference result with the packaged job's default parameters.
SELECT request_id,
  'Período: ' || strftime(timezone('UTC', start_ts), '%Y-%m-%d') || ' a ' || strftime(timezone('UTC', end_ts), '%Y-%m-%d')
  || ' | Filtros: ' || CASE WHEN concat_ws(', ', CASE WHEN trim(private_ip, ' \t\n\r\v\f') <> '' THEN 'IP Privado=' || trim(private_ip, ' \t\n\r\v\f') END, CASE WHEN private_port IS NOT NULL THEN 'Porta Privada=' || CAST(private_port AS VARCHAR) END, CASE WHEN trim(public_ip, ' \t\n\r\v\f') <> '' THEN 'IP Público=' || trim(public_ip, ' \t\n\r\v\f') END, CASE WHEN public_port IS NOT NULL THEN 'Porta Pública=' || CAST(public_port AS VARCHAR) END, CASE WHEN trim(dest_ip, ' \t\n\r\v\f') <> '' THEN 'IP Destino=' || trim(dest_ip, ' \t\n\r\v\f') END, CASE WHEN dest_port IS NOT NULL THEN 'Porta Destino=' || CAST(dest_port AS VARCHAR) END) = '' THEN 'Nenhum' ELSE concat_ws(', ', CASE WHEN trim(private_ip, ' \t\n\r\v\f') <> '' THEN 'IP Privado=' || trim(private_ip, ' \t\n\r\v\f') END, CASE WHEN private_port IS NOT NULL THEN 'Porta Privada=' || CAST(private_port AS VARCHAR) END, CASE WHEN trim(public_ip, ' \t\n\r\v\f') <> '' THEN 'IP Público=' || trim(public_ip, ' \t\n\r\v\f') END, CASE WHEN public_port IS NOT NULL THEN 'Porta Pública=' || CAST(public_port AS VARCHAR) END, CASE WHEN trim(dest_ip, ' \t\n\r\v\f') <> '' THEN 'IP Destino=' || trim(dest_ip, ' \t\n\r\v\f') END, CASE WHEN dest_port IS NOT NULL THEN 'Porta Destino=' || CAST(dest_port AS VARCHAR) END) END AS details
FROM search_requests
