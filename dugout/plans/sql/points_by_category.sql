-- Value counts and points summary of every categorical column.
WITH f AS (SELECT * FROM {{batter_game_facts}}),
listed AS (
  SELECT 'stadium' AS category, stadium::VARCHAR AS value, fantasypoints AS v FROM f
  UNION ALL SELECT 'bat_lineup_id' AS category, bat_lineup_id::VARCHAR AS value, fantasypoints AS v FROM f
  UNION ALL SELECT 'bat_home_id' AS category, bat_home_id::VARCHAR AS value, fantasypoints AS v FROM f
  UNION ALL SELECT 'bat_hand_cd' AS category, bat_hand_cd::VARCHAR AS value, fantasypoints AS v FROM f
  UNION ALL SELECT 'pit_hand_cd' AS category, pit_hand_cd::VARCHAR AS value, fantasypoints AS v FROM f
  UNION ALL SELECT 'wind_direction_park_cd', nullif(wind_direction_park_cd, '0'), fantasypoints FROM f
  UNION ALL SELECT 'precip_park_cd', nullif(precip_park_cd, '0'), fantasypoints FROM f
  UNION ALL SELECT 'sky_park_cd', nullif(sky_park_cd, '0'), fantasypoints FROM f
  UNION ALL SELECT 'temp_bucket', CASE WHEN temp_park_ct BETWEEN 20 AND 89 THEN (temp_park_ct // 10 * 10)::VARCHAR
                           WHEN temp_park_ct <> 0 THEN '90' END, fantasypoints FROM f)
SELECT category, value, count(*) AS frequency, sum(v)::DOUBLE AS sum_points, avg(v) AS mean_points,
       quantile_cont(v, 0.5)::DOUBLE AS median_points, max(v)::DOUBLE AS max_points, min(v)::DOUBLE AS min_points
FROM listed GROUP BY category, value
