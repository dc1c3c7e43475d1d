-- reload_detection: reference result; standalone.
SELECT id, first_id FROM (
  SELECT r.id, (SELECT e.id FROM raw_loads e WHERE e.raw_record = r.raw_record
      AND (e.raw_loaded_at IS NULL, e.raw_loaded_at, e.id) < (r.raw_loaded_at IS NULL, r.raw_loaded_at, r.id)
      AND (e.source_file IS NULL OR r.source_file IS NULL OR e.source_file <> r.source_file)
    ORDER BY e.raw_loaded_at IS NULL, e.raw_loaded_at, e.id LIMIT 1) AS first_id
  FROM raw_loads r) WHERE first_id IS NOT NULL
