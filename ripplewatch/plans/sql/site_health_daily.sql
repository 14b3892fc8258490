SELECT
    site, received_on,
    count(DISTINCT device_id) AS n_devices,
    count(DISTINCT device_id) FILTER (status = 'Fault Detected') AS n_faulty_devices,
    count(*) FILTER (status = 'Buffering') AS n_buffering,
    count(*) FILTER (status = 'Healthy') AS n_healthy,
    count(*) FILTER (status = 'Fault Detected') AS n_fault,
    n_fault / nullif(n_healthy + n_fault, 0) AS fault_share,
    min(rul_prediction) AS min_rul
FROM batch_monitor JOIN designed_samples USING (device_id, seq)
GROUP BY site, received_on
