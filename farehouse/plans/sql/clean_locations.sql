SELECT * EXCLUDE (exported_at) FROM export_locations
