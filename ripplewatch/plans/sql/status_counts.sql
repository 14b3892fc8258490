SELECT status, fault_type, count(*) AS n_samples, count(DISTINCT device_id) AS n_devices
FROM batch_monitor
GROUP BY ALL
