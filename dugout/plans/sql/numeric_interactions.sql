-- Pairwise products of three model features.
SELECT bat_id, game_id, woba10 * iso10 AS woba10_x_iso10, woba10 * temp_park_ct AS woba10_x_temp_park_ct,
       iso10 * temp_park_ct AS iso10_x_temp_park_ct
FROM {{model_frame}} AS m
