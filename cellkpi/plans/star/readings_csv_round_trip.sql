-- The readings, unchanged.
SELECT * FROM wh_readings
