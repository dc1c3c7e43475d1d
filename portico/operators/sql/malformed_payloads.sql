-- malformed_payloads: reference result; standalone.
SELECT id, source_file, raw_loaded_at, raw_record FROM raw_loads
WHERE NOT coalesce(CASE WHEN json_valid(raw_record) THEN try(json_type(raw_record)) = 'OBJECT' END, false)
