SELECT * FROM fleet_incidents
