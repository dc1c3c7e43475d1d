-- catalog_enrich: reference result over the layer CTEs of layers.sql.
SELECT s.vehicle_type, s.total_accesses, c.descripcion AS description, c.categoria_general AS general_class, c.es_activo AS is_active,
  c.tipo_vehiculo IS NOT NULL AND coalesce(c.es_activo, false) AS in_catalog
FROM type_summary s LEFT JOIN vehicle_types c ON s.vehicle_type = c.tipo_vehiculo
