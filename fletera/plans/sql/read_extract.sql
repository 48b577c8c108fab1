SELECT * FROM fleet_extract
