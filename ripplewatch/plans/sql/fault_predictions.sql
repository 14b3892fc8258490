SELECT unit AS device_id, seq, fault_type, confidence FROM fleet_diagnoses
