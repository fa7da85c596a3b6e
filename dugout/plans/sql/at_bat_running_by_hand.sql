-- Per play: points, chronological season batting average, in-game counters by pitcher hand.
SELECT year_id, game_id, seq_events, bat_id, pit_hand_cd, fantasypoints, pitchingpoints,
       CAST(SUM(f_hits) OVER s AS BIGINT) AS hits, CAST(SUM(f_ab) OVER s AS BIGINT) AS at_bats,
       round_even(SUM(f_hits) OVER s / NULLIF(SUM(f_ab) OVER s, 0), 3) AS batting_average,
       CAST(SUM(f_hits) OVER w AS BIGINT) AS gamehits, CAST(SUM(f_ab) OVER w AS BIGINT) AS gameab,
       SUM(f_hits) OVER w / NULLIF(SUM(f_ab) OVER w, 0) AS gameba,
       CAST(SUM(f_singles) OVER w AS BIGINT) AS gamesingles,
       CAST(SUM(f_doubles) OVER w AS BIGINT) AS gamedoubles,
       CAST(SUM(f_triples) OVER w AS BIGINT) AS gametriples,
       CAST(SUM(f_hr) OVER w AS BIGINT) AS gamehr,
       CAST(SUM(f_pa) OVER w AS BIGINT) AS gamepa,
       CAST(SUM(f_ibb) OVER w AS BIGINT) AS gameibb,
       CAST(SUM(f_ubb) OVER w AS BIGINT) AS gameubb,
       CAST(SUM(f_balls) OVER w AS BIGINT) AS gameballs,
       CAST(SUM(f_swing_strikes) OVER w AS BIGINT) AS gameswingstrikes
FROM {{feature_plays}} AS fp
WINDOW w AS (PARTITION BY bat_id, game_id, pit_hand_cd ORDER BY seq_events
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       s AS (PARTITION BY bat_id, year_id ORDER BY game_key, game_id, seq_events
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
