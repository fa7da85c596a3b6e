-- Batting, pitching and steal points of every player per game.
WITH p AS (SELECT DISTINCT * FROM plays),
earned AS (
  SELECT game_id, bat_id AS player_id,
         CASE WHEN event_cd = 23 THEN 12
              WHEN event_cd = 20 THEN 3 + 3 * coalesce(rbi_ct, 0)
              WHEN event_cd = 21 THEN 6 + 3 * coalesce(rbi_ct, 0)
              WHEN event_cd = 22 THEN 9 + 3 * coalesce(rbi_ct, 0)
              WHEN event_cd IN (14, 16) THEN 3 + 3 * coalesce(rbi_ct, 0) ELSE 0 END
         + CASE WHEN bat_fate_id = 4 THEN 3 + 3 * coalesce(rbi_ct, 0) ELSE 0 END AS b, 0.0 AS t, 0 AS s FROM p
  UNION ALL
  SELECT game_id, pit_id, 0, CASE WHEN event_cd = 3 THEN 2.0 WHEN event_cd IN (14, 16, 20, 21, 22, 23) THEN -0.6
                             ELSE 0.0 END, 0 FROM p
  UNION ALL SELECT game_id, base1_run_id, 0, 0.0, 3 FROM p WHERE run1_sb_fl = 'T'
  UNION ALL SELECT game_id, base2_run_id, 0, 0.0, 3 FROM p WHERE run2_sb_fl = 'T'
  UNION ALL SELECT game_id, base3_run_id, 0, 0.0, 3 FROM p WHERE run3_sb_fl = 'T')
SELECT game_id, player_id, sum(b)::DOUBLE AS batting_points, sum(t)::DOUBLE AS pitching_points,
       sum(s)::DOUBLE AS steal_points, (sum(b) + sum(t) + sum(s))::DOUBLE AS total_points
FROM earned WHERE player_id IS NOT NULL GROUP BY game_id, player_id
