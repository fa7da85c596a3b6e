-- Play-style game id of every tracked game: home team, date, and the game's rank where the team played twice.
SELECT game_pk, home || strftime(day, '%Y%m%d') ||
       CASE WHEN COUNT(*) OVER (PARTITION BY home, day) > 1
            THEN RANK() OVER (PARTITION BY home, day ORDER BY game_pk) ELSE 0 END AS game_id
FROM (
  SELECT game_pk, day, COALESCE(play_code, home_team) AS home
  FROM (SELECT game_pk, MIN(game_date) AS day, MIN(home_team) AS home_team FROM pitches GROUP BY game_pk)
  LEFT JOIN (VALUES
    ('LAA', 'ANA'), ('STL', 'SLN'), ('CHC', 'CHN'), ('AZ', 'ARI'), ('LAD', 'LAN'), ('SF', 'SFN'), ('NYM', 'NYN'),
    ('WSH', 'WAS'), ('SD', 'SDN'), ('TB', 'TBA'), ('KC', 'KCA'), ('CWS', 'CHA'), ('NYY', 'NYA')
  ) AS t(tracking_code, play_code) ON home_team = tracking_code)
