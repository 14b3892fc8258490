SELECT device_id, seq, unnest(features) FROM fleet_frames
