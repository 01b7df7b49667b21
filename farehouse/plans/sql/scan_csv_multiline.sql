SELECT file_id, record_no, cells, fits_header FROM csv_records
