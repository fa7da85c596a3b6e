-- Mean points by stadium, by temperature bucket and by both.
WITH f AS (SELECT *, CASE WHEN temp_park_ct BETWEEN 20 AND 89 THEN CAST(floor(temp_park_ct / 10) * 10 AS INTEGER) WHEN temp_park_ct IS NOT NULL THEN 90 END AS temp_bucket FROM {{batter_game_facts}} AS x)
SELECT 'stadium' AS level, stadium, CAST(NULL AS INTEGER) AS temp_bucket, AVG(fantasypoints) AS mean_points,
       CAST(COUNT(*) AS BIGINT) AS rows FROM f GROUP BY stadium
UNION ALL
SELECT 'temp', CAST(NULL AS VARCHAR), temp_bucket, AVG(fantasypoints), CAST(COUNT(*) AS BIGINT) FROM f GROUP BY temp_bucket
UNION ALL
SELECT 'both', stadium, temp_bucket, AVG(fantasypoints), CAST(COUNT(*) AS BIGINT) FROM f GROUP BY stadium, temp_bucket
