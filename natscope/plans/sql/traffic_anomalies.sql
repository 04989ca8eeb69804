-- traffic_anomalies: reference result with the packaged job's default parameters.
WITH counted AS (SELECT epoch_us(ts) // 3600000000 AS hour, count(*) AS n FROM flow_records GROUP BY 1),
hours AS (
  SELECT h.hour, coalesce(n, 0) AS flows
  FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM counted) h LEFT JOIN counted USING (hour)
),
medians AS (SELECT *, median(flows) OVER (PARTITION BY hour % 24) AS expected FROM hours),
spreads AS (SELECT *, median(abs(flows - expected)) OVER (PARTITION BY hour % 24) AS spread FROM medians),
scored AS (SELECT *, CASE WHEN spread > 0 THEN 0.6745 * (flows - expected) / spread END AS score FROM spreads)
SELECT make_timestamptz(hour * 3600000000) AS hour_start, flows, expected, spread, score,
  CASE WHEN spread = 0 THEN CASE WHEN flows > expected THEN 'high' WHEN flows < expected THEN 'low' ELSE 'normal' END
       WHEN score > 3.5 THEN 'high' WHEN score < -3.5 THEN 'low' ELSE 'normal' END AS verdict
FROM scored
