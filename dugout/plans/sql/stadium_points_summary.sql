-- Sum, mean, exact median, max and min of points per stadium.
SELECT stadium, SUM(fantasypoints) AS sum_points, AVG(fantasypoints) AS mean_points,
       CAST(quantile_cont(fantasypoints, 0.5) AS DOUBLE) AS median_points,
       MAX(fantasypoints) AS max_points, MIN(fantasypoints) AS min_points
FROM {{batter_game_facts}} AS f
WHERE fantasypoints IS NOT NULL
GROUP BY stadium
