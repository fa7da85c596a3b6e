-- Play keys that repeat or have a NULL part.
WITH k AS (
  SELECT year_id, game_id, seq_events, COUNT(*) AS n FROM plays GROUP BY year_id, game_id, seq_events
), d AS (
  SELECT year_id, game_id, seq_events, COUNT(*) AS n FROM (SELECT DISTINCT * FROM plays) AS x
  GROUP BY year_id, game_id, seq_events
)
SELECT k.year_id, k.game_id, k.seq_events, CAST(k.n AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
       CASE WHEN k.year_id IS NULL OR k.game_id IS NULL OR k.seq_events IS NULL THEN 'null_key'
            WHEN d.n > 1 THEN 'conflict' ELSE 'exact_repeat' END AS kind
FROM k JOIN d ON k.year_id IS NOT DISTINCT FROM d.year_id AND k.game_id IS NOT DISTINCT FROM d.game_id
             AND k.seq_events IS NOT DISTINCT FROM d.seq_events
WHERE k.n > 1 OR k.year_id IS NULL OR k.game_id IS NULL OR k.seq_events IS NULL
