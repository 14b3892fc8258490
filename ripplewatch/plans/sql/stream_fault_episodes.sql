SELECT * FROM live_incidents
