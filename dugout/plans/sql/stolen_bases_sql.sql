-- Season build: stolen-base points per game, runner and pitcher hand, candidates made distinct.
WITH s AS (SELECT DISTINCT * FROM plays WHERE event_cd = 4),
c AS (
  SELECT game_id, run1_sb_fl, run2_sb_fl, run3_sb_fl, base1_run_id, base2_run_id, base3_run_id, pit_hand_cd,
         CASE WHEN run1_sb_fl = 'T' AND run2_sb_fl = 'T' THEN base1_run_id
              WHEN run1_sb_fl = 'T' AND run3_sb_fl = 'T' THEN base1_run_id
              WHEN run2_sb_fl = 'T' AND run3_sb_fl = 'T' THEN base2_run_id
              WHEN run1_sb_fl = 'T' THEN base1_run_id
              WHEN run2_sb_fl = 'T' THEN base2_run_id
              ELSE base3_run_id END AS base_stl_id
  FROM s
  UNION
  SELECT game_id, run1_sb_fl, run2_sb_fl, run3_sb_fl, base1_run_id, base2_run_id, base3_run_id, pit_hand_cd,
         CASE WHEN run1_sb_fl = 'T' AND run2_sb_fl = 'T' THEN base2_run_id
              WHEN run1_sb_fl = 'T' AND run3_sb_fl = 'T' THEN base3_run_id
              WHEN run2_sb_fl = 'T' AND run3_sb_fl = 'T' THEN base3_run_id
              WHEN run1_sb_fl = 'T' THEN base1_run_id
              WHEN run2_sb_fl = 'T' THEN base2_run_id
              ELSE base3_run_id END
  FROM s
)
SELECT game_id, CAST(strptime(substr(game_id, 4, 8), '%Y%m%d') AS DATE) AS game_date, base_stl_id,
       1 AS stolen_base_fl, pit_hand_cd, CAST(3 * COUNT(*) AS BIGINT) AS stolen_base_points
FROM c WHERE base_stl_id IS NOT NULL
GROUP BY game_id, base_stl_id, pit_hand_cd
