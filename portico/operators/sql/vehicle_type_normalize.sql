-- vehicle_type_normalize: reference result over the layer CTEs of layers.sql.
SELECT _raw_type AS raw_type, any_value(vehicle_type) AS vehicle_type, any_value(_type_error) AS type_error, count(*) AS rows FROM fields GROUP BY _raw_type
