-- Pitches of 2019-04-01..2019-04-07; re-deliveries keep the earliest landed_at.
SELECT game_pk,
       game_date,
       game_year,
       home_team,
       away_team,
       batter,
       pitcher,
       player_name,
       stand,
       p_throws,
       inning,
       inning_topbot,
       outs_when_up,
       at_bat_number,
       pitch_number,
       balls,
       strikes,
       type,
       description,
       events,
       des,
       zone,
       release_speed,
       release_spin_rate,
       plate_x,
       plate_z,
       pfx_x,
       pfx_z,
       release_pos_x,
       release_pos_z,
       release_extension,
       effective_speed,
       vx0,
       vy0,
       vz0,
       ax,
       ay,
       az,
       sz_top,
       sz_bot,
       spin_axis,
       hc_x,
       hc_y,
       hit_distance_sc,
       launch_speed,
       launch_angle,
       estimated_ba_using_speedangle,
       estimated_woba_using_speedangle,
       estimated_slg_using_speedangle,
       MIN(landed_at) AS landed_at
FROM pitches
WHERE game_date BETWEEN DATE '2019-04-01' AND DATE '2019-04-07'
GROUP BY ALL
