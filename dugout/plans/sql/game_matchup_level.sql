-- Season build: at-bat rows reduced per season, game, batter and hand pair.
WITH a AS (
  SELECT p.year_id, p.game_id, CAST(strptime(substr(p.game_id, 4, 8), '%Y%m%d') AS DATE) AS game_date,
         p.bat_hand_cd, p.pit_hand_cd, p.bat_id, p.bat_home_id, p.rbi_ct, p.bat_lineup_id, p.away_score_ct,
         p.home_score_ct, p.home_team_id, g.temp_park_ct, g.wind_direction_park_cd, g.wind_speed_park_ct,
         g.precip_park_cd, g.sky_park_cd, g.win_pit_id, g.park_id, g.daynight_park_cd,
         CAST(SUM(CASE WHEN event_cd IN (20, 21, 22, 23) THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_hits,
         CAST(SUM(CASE WHEN ab_fl = 'T' THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_ab,
         CAST(SUM(CASE WHEN event_cd = 20 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_singles,
         CAST(SUM(CASE WHEN event_cd = 21 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_doubles,
         CAST(SUM(CASE WHEN event_cd = 22 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_triples,
         CAST(SUM(CASE WHEN event_cd = 23 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_hr,
         CAST(SUM(CASE WHEN ab_fl = 'T' OR event_cd IN (14, 15, 16) THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_pa,
         CAST(SUM(CASE WHEN event_cd = 15 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_ibb,
         CAST(SUM(CASE WHEN event_cd = 14 THEN 1 ELSE 0 END) OVER w AS INTEGER) AS game_ubb,
         CAST(SUM(pa_ball_ct) OVER w AS INTEGER) AS game_balls,
         CAST(SUM(pa_swingmiss_strike_ct) OVER w AS INTEGER) AS game_swing_strikes,
         CAST(CASE WHEN event_cd = 3 THEN 2 WHEN event_cd IN (20, 21, 22, 23, 14, 16) THEN -0.6 ELSE 0 END
              AS DECIMAL(5,2)) AS pitching_points,
         CAST(CASE WHEN event_cd = 23 THEN 10 WHEN event_cd = 20 THEN 3 + rbi_ct * 2
                   WHEN event_cd = 21 THEN 5 + rbi_ct * 2 WHEN event_cd IN (14, 16) THEN -0.6 + rbi_ct * 2
                   WHEN event_cd = 22 THEN 8 + rbi_ct * 2 ELSE 0 END AS DECIMAL(5,2)) AS batting_points
  FROM (SELECT DISTINCT * EXCLUDE (event_tx) FROM plays) AS p
  LEFT JOIN games AS g ON p.year_id = g.year_id AND p.game_id = g.game_id
  WINDOW w AS (PARTITION BY p.bat_id, p.game_id ORDER BY p.inn_ct RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT year_id, game_id, game_date, bat_hand_cd, pit_hand_cd, bat_id, MAX(bat_home_id) AS bat_home_id,
       CAST(SUM(rbi_ct) AS BIGINT) AS rbi_ct, MAX(bat_lineup_id) AS bat_lineup_id, MAX(away_score_ct) AS away_score_ct,
       MAX(home_score_ct) AS home_score_ct, MAX(home_team_id) AS home_team_id, MAX(temp_park_ct) AS temp_park_ct,
       MAX(wind_direction_park_cd) AS wind_direction_park_cd, MAX(wind_speed_park_ct) AS wind_speed_park_ct,
       MAX(precip_park_cd) AS precip_park_cd, MAX(sky_park_cd) AS sky_park_cd, MAX(win_pit_id) AS win_pit_id,
       MAX(park_id) AS park_id, MAX(daynight_park_cd) AS daynight_park_cd,
       MAX(game_hits) AS game_hits, MAX(game_ab) AS game_ab, MAX(game_singles) AS game_singles, MAX(game_doubles) AS game_doubles, MAX(game_triples) AS game_triples, MAX(game_hr) AS game_hr, MAX(game_pa) AS game_pa, MAX(game_ibb) AS game_ibb, MAX(game_ubb) AS game_ubb, MAX(game_balls) AS game_balls, MAX(game_swing_strikes) AS game_swing_strikes,
       MAX(pitching_points) AS pitching_points, MAX(batting_points) AS batting_points
FROM a
GROUP BY year_id, game_id, game_date, bat_hand_cd, pit_hand_cd, bat_id
