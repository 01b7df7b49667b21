SELECT * EXCLUDE (export_id, exported_at) FROM export_locations
