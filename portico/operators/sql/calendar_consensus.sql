-- calendar_consensus: reference result over the layer CTEs of layers.sql.
SELECT event_date, count(*) AS entries, count(*) FILTER (WHERE is_holiday) AS holiday_entries, count(*) FILTER (WHERE is_vacation) AS vacation_entries,
  avg(is_holiday::INT) > 0.5 AS is_holiday, avg(is_vacation::INT) > 0.5 AS is_vacation
FROM silver WHERE is_valid GROUP BY event_date
