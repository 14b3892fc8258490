SELECT device_id, seq, rul_prediction, rul_spread
FROM fleet_estimates JOIN fleet_buffers USING (unit, seq)
WHERE n_buffered >= 11
