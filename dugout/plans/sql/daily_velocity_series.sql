-- Mean, min and max release speed per game date over distinct pitches.
SELECT game_date, AVG(release_speed) AS mean_speed, MIN(release_speed) AS min_speed,
       MAX(release_speed) AS max_speed, CAST(COUNT(*) AS BIGINT) AS pitches
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM pitches) AS p
WHERE release_speed IS NOT NULL
GROUP BY game_date
