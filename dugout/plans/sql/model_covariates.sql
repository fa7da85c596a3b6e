-- Temperature bucket and class, squared terms and crossed labels for the count models.
SELECT bat_id, game_id,
       CASE WHEN temp_park_ct BETWEEN 20 AND 89 THEN CAST(floor(temp_park_ct / 10) * 10 AS INTEGER)
            WHEN temp_park_ct IS NOT NULL THEN 90 END AS temp_bucket,
       CASE WHEN temp_park_ct >= 70 THEN 'hot' WHEN temp_park_ct < 70 THEN 'cold' END AS hot_cold,
       CAST(rollingpa_10 * rollingpa_10 AS BIGINT) AS pa10_sq,
       CAST(temp_park_ct AS BIGINT) * temp_park_ct AS temp_sq,
       'L.R' AS split,
       'L.R.' || stadium || '.' || bat_id AS split_stadium_batter
FROM {{model_frame}} AS m
