-- Play ids of tracked players without one, from games with equal numbers of plate appearances.
WITH ids AS (SELECT key_mlbam, key_retro FROM {{player_id_lookup}} AS l WHERE key_retro IS NOT NULL),
tracked AS (
  SELECT player_id, game_id, role, COUNT(DISTINCT at_bat_number) AS appearances
  FROM (SELECT game_pk, at_bat_number, batter AS player_id, 'bat' AS role FROM pitches
        UNION ALL SELECT game_pk, at_bat_number, pitcher, 'pit' FROM pitches) JOIN {{tracked_games}} AS g USING (game_pk)
  WHERE player_id NOT IN (SELECT key_mlbam FROM ids)
  GROUP BY ALL
), ended AS (SELECT * FROM plays WHERE ab_fl = 'T' OR event_cd IN (14, 15, 16)),
played AS (
  SELECT play_id, game_id, role, COUNT(DISTINCT seq_events) AS appearances
  FROM (SELECT game_id, seq_events, bat_id AS play_id, 'bat' AS role FROM ended
        UNION ALL SELECT game_id, seq_events, pit_id, 'pit' FROM ended)
  WHERE play_id NOT IN (SELECT key_retro FROM ids)
  GROUP BY ALL
), fits AS (
  SELECT player_id, play_id, COUNT(*) AS agreeing FROM tracked JOIN played USING (game_id, role, appearances) GROUP BY ALL
), players AS (SELECT player_id, COUNT(*) AS outings FROM tracked GROUP BY player_id),
sure AS (
  SELECT f.* FROM fits AS f JOIN players AS p USING (player_id)
  WHERE 2 * agreeing > outings AND NOT EXISTS (
    SELECT 1 FROM fits AS o WHERE o.player_id = f.player_id AND o.play_id <> f.play_id AND o.agreeing >= f.agreeing)
)
SELECT player_id, outings, play_id, agreeing
FROM players LEFT JOIN (SELECT * FROM sure WHERE play_id IN (SELECT play_id FROM sure GROUP BY play_id HAVING COUNT(*) = 1))
  USING (player_id)
