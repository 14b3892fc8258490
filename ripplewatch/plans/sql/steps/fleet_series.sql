SELECT device_id AS unit, * FROM samples
