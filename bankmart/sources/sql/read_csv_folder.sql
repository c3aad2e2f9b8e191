SELECT * EXCLUDE (file_path, line_no) FROM (${sources/delivered_records})
