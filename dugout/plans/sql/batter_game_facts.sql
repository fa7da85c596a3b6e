-- One row per batter, game and hand pair with points, game counters, steals and last context.
WITH k AS (
  SELECT * FROM {{feature_plays}} AS fp
  WHERE bat_id IS NOT NULL AND bat_hand_cd IS NOT NULL AND pit_hand_cd IS NOT NULL
), r AS (
  SELECT k.*, COALESCE(s.name, '0') AS stadium,
         SUM(f_hits) OVER w AS gamehits,
         SUM(f_ab) OVER w AS gameab,
         SUM(f_singles) OVER w AS gamesingles,
         SUM(f_doubles) OVER w AS gamedoubles,
         SUM(f_triples) OVER w AS gametriples,
         SUM(f_hr) OVER w AS gamehr,
         SUM(f_pa) OVER w AS gamepa,
         SUM(f_ibb) OVER w AS gameibb,
         SUM(f_ubb) OVER w AS gameubb,
         SUM(f_balls) OVER w AS gameballs,
         SUM(f_swing_strikes) OVER w AS gameswingstrikes
  FROM k LEFT JOIN (VALUES
    ('ANA', 'Angel Stadium of Anaheim'),
    ('ARI', 'Chase Field'),
    ('ATL', 'Turner Field'),
    ('BAL', 'Oriole Park at Camden Yards'),
    ('BOS', 'Fenway Park'),
    ('CHA', 'Guaranteed Rate Field'),
    ('CHN', 'Wrigley Field'),
    ('CIN', 'Great American Ball Park'),
    ('CLE', 'Progressive Field'),
    ('COL', 'Coors Field'),
    ('DET', 'Comerica Park'),
    ('HOU', 'Minute Maid Park'),
    ('KCA', 'Kauffman Stadium'),
    ('LAN', 'Dodger Stadium'),
    ('MIA', 'Marlins Park'),
    ('MIL', 'Miller Park'),
    ('MIN', 'Target Field'),
    ('NYA', 'Yankee Stadium'),
    ('NYN', 'Citi Field'),
    ('OAK', 'Oakland Coliseum'),
    ('PHI', 'Citizens Bank Park'),
    ('PIT', 'PNC Park'),
    ('SDN', 'Petco Park'),
    ('SEA', 'Safeco Field'),
    ('SFN', 'AT&T Park'),
    ('SLN', 'Busch Stadium'),
    ('TBA', 'Tropicana Field'),
    ('TEX', 'Globe Life Park in Arlington'),
    ('TOR', 'Rogers Centre'),
    ('WAS', 'Nationals Park')) AS s(code, name) ON k.home_team_id = s.code
  WINDOW w AS (PARTITION BY bat_id, game_id, pit_hand_cd ORDER BY seq_events
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT year_id, game_id, bat_id, bat_hand_cd, pit_hand_cd, SUM(fantasypoints) AS fantasypoints,
         MAX(gamehits) AS gamehits, MAX(gameab) AS gameab, MAX(gamesingles) AS gamesingles, MAX(gamedoubles) AS gamedoubles, MAX(gametriples) AS gametriples, MAX(gamehr) AS gamehr, MAX(gamepa) AS gamepa, MAX(gameibb) AS gameibb, MAX(gameubb) AS gameubb, MAX(gameballs) AS gameballs, MAX(gameswingstrikes) AS gameswingstrikes,
         arg_max({'stadium': stadium, 'bat_lineup_id': bat_lineup_id, 'bat_home_id': bat_home_id,
                  'temp_park_ct': temp_park_ct, 'wind_direction_park_cd': wind_direction_park_cd,
                  'wind_speed_park_ct': wind_speed_park_ct, 'precip_park_cd': precip_park_cd,
                  'sky_park_cd': sky_park_cd, 'win_pit_id': win_pit_id}, seq_events) AS ctx
  FROM r GROUP BY year_id, game_id, bat_id, bat_hand_cd, pit_hand_cd
)
SELECT g.year_id, g.game_id, substr(g.game_id, 4, 9) AS game_key, g.bat_id, g.bat_hand_cd, g.pit_hand_cd,
       g.fantasypoints, sb.stolen_base_points,
       CAST(g.gamehits AS BIGINT) AS gamehits, CAST(g.gameab AS BIGINT) AS gameab, CAST(g.gamesingles AS BIGINT) AS gamesingles, CAST(g.gamedoubles AS BIGINT) AS gamedoubles, CAST(g.gametriples AS BIGINT) AS gametriples, CAST(g.gamehr AS BIGINT) AS gamehr, CAST(g.gamepa AS BIGINT) AS gamepa, CAST(g.gameibb AS BIGINT) AS gameibb, CAST(g.gameubb AS BIGINT) AS gameubb, CAST(g.gameballs AS BIGINT) AS gameballs, CAST(g.gameswingstrikes AS BIGINT) AS gameswingstrikes,
       g.ctx.stadium AS stadium, g.ctx.bat_lineup_id AS bat_lineup_id, g.ctx.bat_home_id AS bat_home_id,
       g.ctx.temp_park_ct AS temp_park_ct, g.ctx.wind_direction_park_cd AS wind_direction_park_cd,
       g.ctx.wind_speed_park_ct AS wind_speed_park_ct, g.ctx.precip_park_cd AS precip_park_cd,
       g.ctx.sky_park_cd AS sky_park_cd, g.ctx.win_pit_id AS win_pit_id
FROM g LEFT JOIN {{steal_points_r}} AS sb ON g.game_id = sb.game_id AND g.bat_id = sb.base_stl_id
