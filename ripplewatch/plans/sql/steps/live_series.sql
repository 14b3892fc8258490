SELECT device_id AS unit, * FROM arrivals WHERE NOT is_stale
