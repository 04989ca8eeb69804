-- audit_recent: reference result with the packaged job's default parameters.
SELECT CAST(rank AS INTEGER) AS rank, user_id, username, action, details, ip_address, ts, audit_date FROM (
  SELECT *, row_number() OVER (ORDER BY ts DESC, user_id ASC NULLS LAST, username ASC NULLS LAST, action ASC NULLS LAST,
                                     details ASC NULLS LAST, ip_address ASC NULLS LAST) AS rank
  FROM audit_log
) WHERE rank <= 100
