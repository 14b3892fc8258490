SELECT
    episode.device_id, first_seq, main_fault_type, n_samples, alerted_at, file_id, uploaded_at,
    (epoch_us(uploaded_at) - epoch_us(alerted_at)) / 1e6 AS wait_s
FROM timed_episodes AS episode
LEFT JOIN csv_files AS upload ON upload.device_id = episode.device_id AND uploaded_at >= alerted_at
QUALIFY
    row_number() OVER (PARTITION BY episode.device_id, first_seq ORDER BY uploaded_at, file_id) = 1
