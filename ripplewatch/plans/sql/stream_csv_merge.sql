WITH current AS (
    SELECT file_id, file_name
    FROM csv_files
    WHERE file_id NOT IN (SELECT file_id FROM capture_lines WHERE reason = 'bad_header')
    QUALIFY row_number() OVER (
        PARTITION BY device_id, file_name ORDER BY uploaded_at DESC, file_id DESC
    ) = 1
)
SELECT device_id, file_name, line_no, file_id, csv_ingest.* EXCLUDE (file_id, line_no, device_id)
FROM csv_ingest JOIN current USING (file_id)
