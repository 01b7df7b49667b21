SELECT table_name, repeated_rows, repeated_rows > 0 AS has_repeats FROM shapes
