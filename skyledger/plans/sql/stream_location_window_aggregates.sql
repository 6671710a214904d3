SELECT * FROM location_windows
