-- Expanding statistics of game points over the prefix ending one row back.
SELECT bat_id, game_id, bat_hand_cd, pit_hand_cd,
       CAST(SUM(fantasypoints) OVER e AS DOUBLE) AS exp_sum, AVG(fantasypoints) OVER e AS exp_mean,
       CAST(MAX(fantasypoints) OVER e AS DOUBLE) AS exp_max, CAST(MIN(fantasypoints) OVER e AS DOUBLE) AS exp_min
FROM {{batter_game_facts}} AS f
WINDOW e AS (PARTITION BY bat_id, pit_hand_cd, year_id ORDER BY game_key, game_id, bat_hand_cd
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
