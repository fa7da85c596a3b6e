-- Pitcher points per game, pitcher and hand pair.
SELECT year_id, game_id, substr(game_id, 4, 9) AS game_key, pit_id, bat_hand_cd, pit_hand_cd,
       SUM(pitchingpoints) AS pitchingpoints
FROM {{feature_plays}} AS fp
WHERE pit_id IS NOT NULL AND bat_hand_cd IS NOT NULL AND pit_hand_cd IS NOT NULL
GROUP BY year_id, game_id, pit_id, bat_hand_cd, pit_hand_cd
