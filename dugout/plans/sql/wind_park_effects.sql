-- Mean points and rows by wind direction, stadium and temperature bucket.
SELECT wind_direction_park_cd, stadium, CASE WHEN temp_park_ct BETWEEN 20 AND 89 THEN CAST(floor(temp_park_ct / 10) * 10 AS INTEGER) WHEN temp_park_ct IS NOT NULL THEN 90 END AS temp_bucket, AVG(fantasypoints) AS mean_points,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM {{batter_game_facts}} AS f
GROUP BY ALL
