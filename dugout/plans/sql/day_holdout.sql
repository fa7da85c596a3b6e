-- The greatest game key is the test day; every other row trains.
WITH m AS (SELECT * FROM {{model_frame}} AS x)
SELECT bat_id, game_id, game_key, CASE WHEN game_key = (SELECT MAX(game_key) FROM m) THEN 'test' ELSE 'train' END AS split
FROM m
