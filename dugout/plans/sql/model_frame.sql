-- Complete left-batter / right-pitcher modelling rows with width-10 form.
SELECT * FROM (
  SELECT bat_id, game_id, fantasypoints, CAST(fantasypoints > 0 AS INTEGER) AS fpbin, game_key,
         CAST(bat_lineup_id AS VARCHAR) AS bat_lineup_id, bat_home_id, stadium,
         CASE WHEN temp_park_ct >= 70 THEN 'hot' ELSE 'cold' END AS temp, temp_park_ct, wind_speed_park_ct,
         rollingballs_10, rollingpa_10, rollinghits_10, eb10, woba10, iso10
  FROM {{rolling_form_features}} AS f
  WHERE bat_hand_cd = 'L' AND pit_hand_cd = 'R'
) AS m
WHERE bat_id IS NOT NULL AND game_id IS NOT NULL AND fantasypoints IS NOT NULL AND fpbin IS NOT NULL
  AND game_key IS NOT NULL AND bat_lineup_id IS NOT NULL AND bat_home_id IS NOT NULL AND stadium IS NOT NULL
  AND temp IS NOT NULL AND temp_park_ct IS NOT NULL AND wind_speed_park_ct IS NOT NULL
  AND rollingballs_10 IS NOT NULL AND rollingpa_10 IS NOT NULL AND rollinghits_10 IS NOT NULL
  AND eb10 IS NOT NULL AND woba10 IS NOT NULL AND iso10 IS NOT NULL
