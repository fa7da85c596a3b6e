-- Tracked plate appearances beside their scored plays, linked by order within a batter's game.
WITH plays_once AS (SELECT DISTINCT * EXCLUDE (event_tx) FROM plays),
clashing AS (
  SELECT DISTINCT game_id, bat_id FROM plays_once
  JOIN (SELECT game_id, seq_events FROM plays_once GROUP BY ALL HAVING COUNT(*) > 1) USING (game_id, seq_events)
), played AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id, bat_id ORDER BY seq_events) AS number,
         COUNT(*) OVER (PARTITION BY game_id, bat_id) AS appearances
  FROM plays_once ANTI JOIN clashing USING (game_id, bat_id)
  WHERE ab_fl = 'T' OR event_cd IN (14, 15, 16)
), tracked AS (
  SELECT game_id, key_retro AS bat_id, at_bat_number, COUNT(*) AS pitches,
         MAX(launch_speed) FILTER (type = 'X') AS launch_speed, MAX(launch_angle) FILTER (type = 'X') AS launch_angle,
         MAX(estimated_woba_using_speedangle) FILTER (type = 'X') AS xwoba,
         ROW_NUMBER() OVER (PARTITION BY game_id, key_retro ORDER BY at_bat_number) AS number,
         COUNT(*) OVER (PARTITION BY game_id, key_retro) AS appearances
  FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM pitches)
  JOIN {{tracked_games}} AS g USING (game_pk)
  JOIN {{player_id_lookup}} AS ids ON batter = key_mlbam AND key_retro IS NOT NULL
  GROUP BY game_id, key_retro, at_bat_number
)
SELECT game_id, seq_events, at_bat_number, bat_id, event_cd,
       CAST(CASE event_cd WHEN 23 THEN 12 WHEN 20 THEN 3 + 3 * rbi WHEN 21 THEN 6 + 3 * rbi WHEN 22 THEN 9 + 3 * rbi
                          WHEN 14 THEN 3 + 3 * rbi WHEN 16 THEN 3 + 3 * rbi ELSE 0 END
            + CASE WHEN bat_fate_id = 4 THEN 3 + 3 * rbi ELSE 0 END AS DOUBLE) AS fantasypoints,
       pitches, launch_speed, launch_angle, xwoba
FROM (SELECT *, COALESCE(rbi_ct, 0) AS rbi FROM played) JOIN tracked USING (game_id, bat_id, number, appearances)
