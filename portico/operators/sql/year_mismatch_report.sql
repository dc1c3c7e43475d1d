-- year_mismatch_report: reference result over the layer CTEs of layers.sql.
SELECT year, year(event_date) AS date_year, count(*) AS records, count(*) FILTER (WHERE is_valid) AS valid_records
FROM conformed WHERE year IS NOT NULL AND event_date IS NOT NULL AND year <> year(event_date) GROUP BY year, year(event_date)
