SELECT file_id, line_no, device_id, reason, raw_line FROM capture_lines WHERE reason IS NOT NULL
