-- Feature path: 3 points per credited steal per game and runner, over distinct plays.
SELECT game_id, base_stl_id, CAST(3 * COUNT(*) AS BIGINT) AS stolen_base_points
FROM (
  SELECT game_id, UNNEST(CASE
      WHEN run1_sb_fl = 'T' AND run2_sb_fl = 'T' THEN [base1_run_id, base2_run_id]
      WHEN run1_sb_fl = 'T' AND run3_sb_fl = 'T' THEN [base1_run_id, base3_run_id]
      WHEN run2_sb_fl = 'T' AND run3_sb_fl = 'T' THEN [base2_run_id, base3_run_id]
      WHEN run1_sb_fl = 'T' THEN [base1_run_id]
      WHEN run2_sb_fl = 'T' THEN [base2_run_id]
      ELSE [base3_run_id] END) AS base_stl_id
  FROM (SELECT DISTINCT * FROM plays WHERE event_cd = 4) AS s
) AS c
WHERE base_stl_id IS NOT NULL
GROUP BY game_id, base_stl_id
