-- error_breakdown: reference result over the layer CTEs of layers.sql.
SELECT validation_errors, count(*) AS records FROM silver WHERE NOT is_valid GROUP BY validation_errors ORDER BY records DESC
