-- Distinct plays joined to their game, scored, with per-play counter flags.
SELECT p.*, g.temp_park_ct, g.wind_direction_park_cd, g.wind_speed_park_ct, g.precip_park_cd, g.sky_park_cd,
         g.win_pit_id, g.park_id, g.daynight_park_cd, substr(p.game_id, 4, 9) AS game_key,
         (CASE WHEN event_cd = 23 THEN 12.0
                WHEN event_cd = 20 THEN 3 + 3.0 * rbi_ct
                WHEN event_cd = 21 THEN 6 + 3.0 * rbi_ct
                WHEN event_cd IN (14, 16) THEN 3 + 3.0 * rbi_ct
                WHEN event_cd = 22 THEN 9 + 3.0 * rbi_ct
                ELSE 0.0 END)
          + (CASE WHEN bat_fate_id = 4 THEN 3 + 3.0 * rbi_ct ELSE 0.0 END) AS fantasypoints,
         CASE WHEN event_cd = 3 THEN 2.0 WHEN event_cd IN (20, 21, 22, 23, 14, 16) THEN -0.6 ELSE 0.0 END AS pitchingpoints,
         CASE WHEN event_cd IN (20, 21, 22, 23) THEN 1 ELSE 0 END AS f_hits,
         CASE WHEN ab_fl = 'T' THEN 1 ELSE 0 END AS f_ab,
         CASE WHEN event_cd = 20 THEN 1 ELSE 0 END AS f_singles,
         CASE WHEN event_cd = 21 THEN 1 ELSE 0 END AS f_doubles,
         CASE WHEN event_cd = 22 THEN 1 ELSE 0 END AS f_triples,
         CASE WHEN event_cd = 23 THEN 1 ELSE 0 END AS f_hr,
         CASE WHEN ab_fl = 'T' OR event_cd IN (14, 15, 16) THEN 1 ELSE 0 END AS f_pa,
         CASE WHEN event_cd = 15 THEN 1 ELSE 0 END AS f_ibb,
         CASE WHEN event_cd = 14 THEN 1 ELSE 0 END AS f_ubb,
         pa_ball_ct AS f_balls, pa_swingmiss_strike_ct AS f_swing_strikes
  FROM (SELECT DISTINCT * FROM plays) AS p
  JOIN games AS g ON p.year_id = g.year_id AND p.game_id = g.game_id
