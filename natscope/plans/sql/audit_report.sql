-- audit_report: reference result with the packaged job's default parameters.
SELECT ts, username, action,
  CASE WHEN contains(action, 'LOGIN') THEN 'login'
       WHEN contains(action, 'LOGOUT') THEN 'logout'
       WHEN contains(action, 'BUSCA') OR contains(action, 'SEARCH') THEN 'search'
       WHEN contains(action, 'EXPORT') THEN 'export'
       WHEN contains(action, 'USER') OR contains(action, 'PASSWORD') THEN 'user'
       ELSE 'other' END AS category,
  CASE WHEN details IS NULL OR details = '' THEN '-'
       WHEN length(details) > 100 THEN substring(details, 1, 100) || '...'
       ELSE details END AS details_shown,
  CASE WHEN ip_address IS NULL OR ip_address = '' THEN '-' ELSE ip_address END AS ip_shown
FROM audit_log
