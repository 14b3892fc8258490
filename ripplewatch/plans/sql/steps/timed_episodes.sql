-- The fault episodes with their site, their times by the device's clock, and their first arrival.
SELECT
    device_id, first_seq, main_fault_type, n_samples, site,
    min(sampled_at) AS started_at, max(sampled_at) AS ended_at, min(received_at) AS alerted_at
FROM fault_episodes JOIN samples USING (device_id) LEFT JOIN devices USING (device_id)
WHERE seq BETWEEN first_seq AND last_seq
GROUP BY ALL
