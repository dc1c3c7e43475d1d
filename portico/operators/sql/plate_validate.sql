-- plate_validate: reference result over the layer CTEs of layers.sql.
SELECT _raw_plate AS raw_plate, any_value(plate) AS plate, any_value(_plate_error) AS plate_error, count(*) AS rows FROM fields GROUP BY _raw_plate
