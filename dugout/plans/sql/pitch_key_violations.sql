-- Pitch keys that repeat or have a NULL part; re-deliveries differ only in landed_at.
WITH k AS (
  SELECT game_pk, at_bat_number, pitch_number, COUNT(*) AS n FROM pitches GROUP BY ALL
), d AS (
  SELECT game_pk, at_bat_number, pitch_number, COUNT(*) AS n FROM (SELECT DISTINCT * FROM pitches) AS x GROUP BY ALL
), v AS (
  SELECT game_pk, at_bat_number, pitch_number, COUNT(*) AS n
  FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM pitches) AS x GROUP BY ALL
)
SELECT k.game_pk, k.at_bat_number, k.pitch_number, CAST(k.n AS BIGINT) AS rows,
       CAST(d.n AS BIGINT) AS distinct_rows, CAST(v.n AS BIGINT) AS distinct_values,
       CASE WHEN k.game_pk IS NULL OR k.at_bat_number IS NULL OR k.pitch_number IS NULL THEN 'null_key'
            WHEN v.n = 1 THEN 'redelivered' ELSE 'conflict' END AS kind
FROM k
JOIN d ON k.game_pk IS NOT DISTINCT FROM d.game_pk AND k.at_bat_number IS NOT DISTINCT FROM d.at_bat_number
      AND k.pitch_number IS NOT DISTINCT FROM d.pitch_number
JOIN v ON k.game_pk IS NOT DISTINCT FROM v.game_pk AND k.at_bat_number IS NOT DISTINCT FROM v.at_bat_number
      AND k.pitch_number IS NOT DISTINCT FROM v.pitch_number
WHERE k.n > 1 OR k.game_pk IS NULL OR k.at_bat_number IS NULL OR k.pitch_number IS NULL
