-- Mean points by stadium and temperature bucket, one column per bucket.
WITH f AS (SELECT *, CASE WHEN temp_park_ct BETWEEN 20 AND 89 THEN CAST(floor(temp_park_ct / 10) * 10 AS INTEGER)
                          WHEN temp_park_ct IS NOT NULL THEN 90 END AS temp_bucket
           FROM {{batter_game_facts}} AS x)
SELECT stadium,
       AVG(CASE WHEN temp_bucket = 20 THEN fantasypoints END) AS t20,
       AVG(CASE WHEN temp_bucket = 30 THEN fantasypoints END) AS t30,
       AVG(CASE WHEN temp_bucket = 40 THEN fantasypoints END) AS t40,
       AVG(CASE WHEN temp_bucket = 50 THEN fantasypoints END) AS t50,
       AVG(CASE WHEN temp_bucket = 60 THEN fantasypoints END) AS t60,
       AVG(CASE WHEN temp_bucket = 70 THEN fantasypoints END) AS t70,
       AVG(CASE WHEN temp_bucket = 80 THEN fantasypoints END) AS t80,
       AVG(CASE WHEN temp_bucket = 90 THEN fantasypoints END) AS t90,
       AVG(CASE WHEN temp_bucket IS NULL THEN fantasypoints END) AS t_null
FROM f GROUP BY stadium
