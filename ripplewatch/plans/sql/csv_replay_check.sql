SELECT
    file_id, csv_files.device_id,
    count(status) AS n_samples,
    count(*) FILTER (status = 'Buffering') AS n_buffering,
    count(*) FILTER (status = 'Healthy') AS n_healthy,
    count(*) FILTER (status = 'Fault Detected') AS n_fault,
    n_fault > 0 AS fault_seen,
    min(line_no) FILTER (status = 'Fault Detected') AS first_fault_line
FROM csv_files LEFT JOIN capture_verdicts USING (file_id)
GROUP BY file_id, csv_files.device_id
