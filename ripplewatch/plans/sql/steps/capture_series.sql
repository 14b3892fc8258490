SELECT file_id AS unit, line_no AS seq, * FROM csv_ingest
