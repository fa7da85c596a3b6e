-- Training rows numbered by game key, batter and game; fold = position mod 5.
WITH m AS (SELECT * FROM {{model_frame}} AS x)
SELECT bat_id, game_id, CAST((ROW_NUMBER() OVER (ORDER BY game_key, bat_id, game_id) - 1) % 5 AS INTEGER) AS fold
FROM m
WHERE game_key <> (SELECT MAX(game_key) FROM m)
