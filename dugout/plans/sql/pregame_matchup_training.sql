-- Points per batter, game and hand matchup beside the season's rates before that game.
WITH p AS (
  SELECT *, lower(bat_hand_cd || pit_hand_cd) AS matchup FROM {{feature_plays}} AS f
), g AS (
  SELECT year_id, game_id, game_key, bat_id, matchup, SUM(fantasypoints) AS fantasypoints, SUM(f_ubb) AS ubb, SUM(f_ibb) AS ibb,
         SUM(f_singles) AS singles, SUM(f_doubles) AS doubles, SUM(f_triples) AS triples, SUM(f_hr) AS hr, SUM(f_ab) AS ab, SUM(f_pa) AS pa
  FROM p WHERE matchup IN ('rl', 'rr', 'lr', 'll') GROUP BY ALL
), b AS (
  SELECT g.year_id, g.game_id, g.bat_id, g.matchup, ANY_VALUE(g.fantasypoints) AS fantasypoints, COALESCE(SUM(o.pa), 0) AS pa, SUM(o.ab) AS ab,
         SUM(o.ubb + o.ibb) AS walks, SUM(o.singles) AS singles, SUM(o.doubles) AS doubles, SUM(o.triples) AS triples, SUM(o.hr) AS hr
  FROM g LEFT JOIN g AS o ON g.year_id = o.year_id AND g.bat_id = o.bat_id AND g.matchup = o.matchup AND o.game_key < g.game_key
  GROUP BY ALL
)
SELECT year_id, game_id, bat_id, matchup, fantasypoints, CAST(pa AS BIGINT) AS prior_pa,
       (0.7 * walks + 0.9 * singles + 1.25 * doubles + 1.6 * triples + 2.0 * hr) / NULLIF(CAST(pa AS DOUBLE), 0) AS woba,
       (doubles + triples + hr) / NULLIF(CAST(ab AS DOUBLE), 0) AS iso,
       CASE WHEN year_id = (SELECT MAX(year_id) FROM p) THEN 'test' ELSE 'train' END AS split
FROM b
