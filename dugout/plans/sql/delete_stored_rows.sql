-- Games whose temperature is not recorded as unknown.
SELECT * FROM games WHERE temp_park_ct IS DISTINCT FROM 0
