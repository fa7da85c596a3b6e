-- Slugging, on-base and OPS over the previous 10 game rows.
WITH r AS (
  SELECT bat_id, game_id, bat_hand_cd, pit_hand_cd,
         CAST(rollingsingles_10 + 2 * rollingdoubles_10 + 3 * rollingtriples_10 + 4 * rollinghr_10 AS DOUBLE)
           / NULLIF(CAST(rollingab_10 AS DOUBLE), 0) AS slg10,
         CAST(rollinghits_10 + rollingubb_10 + rollingibb_10 AS DOUBLE)
           / NULLIF(CAST(rollingab_10 + rollingubb_10 + rollingibb_10 AS DOUBLE), 0) AS obp10
  FROM {{rolling_form_features}} AS f
)
SELECT bat_id, game_id, bat_hand_cd, pit_hand_cd, slg10, obp10, slg10 + obp10 AS ops10 FROM r
