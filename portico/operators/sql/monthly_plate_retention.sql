-- monthly_plate_retention: reference result over the layer CTEs of layers.sql.
, active AS (SELECT DISTINCT plate, date_trunc('month', event_date)::DATE AS month FROM silver WHERE is_valid),
firsts AS (SELECT plate, min(month) AS month FROM active GROUP BY plate),
kinds AS (SELECT a.month, a.month = f.month AS fresh, p.plate IS NOT NULL AS retained FROM active a JOIN firsts f USING (plate)
  LEFT JOIN active p ON p.plate = a.plate AND p.month = a.month - INTERVAL 1 MONTH),
lapses AS (SELECT (a.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS n FROM active a
  WHERE NOT EXISTS (SELECT 1 FROM active l WHERE l.plate = a.plate AND l.month = a.month + INTERVAL 1 MONTH) GROUP BY ALL)
SELECT k.month, count(*) AS active_plates, count(*) FILTER (WHERE fresh) AS new_plates, count(*) FILTER (WHERE retained) AS retained_plates,
  count(*) FILTER (WHERE NOT fresh AND NOT retained) AS returning_plates, coalesce(any_value(l.n), 0) AS lapsed_plates
FROM kinds k LEFT JOIN lapses l USING (month) GROUP BY k.month
