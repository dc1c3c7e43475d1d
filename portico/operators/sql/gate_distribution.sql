-- gate_distribution: reference result over the layer CTEs of layers.sql.
SELECT gate, total_accesses, operating_days,
  CAST(((20 * hours + total_accesses) // (2 * total_accesses)) / 10.0 AS DECIMAL(4,1)) AS avg_hour,
  CAST(((20000 * (total_accesses) + ((SELECT count(*) FROM silver WHERE gate IS NOT NULL))) // (2 * ((SELECT count(*) FROM silver WHERE gate IS NOT NULL)))) / 100.0 AS DECIMAL(5,2)) AS pct
FROM (SELECT gate, count(*) AS total_accesses, count(DISTINCT CAST(event_ts AS DATE)) AS operating_days, CAST(sum(hour(event_ts)) AS BIGINT) AS hours
  FROM silver WHERE is_valid AND gate IS NOT NULL GROUP BY gate) ORDER BY total_accesses DESC, gate
