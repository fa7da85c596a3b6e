-- Concordance of consecutive rows in batter, game key and game order.
WITH s AS (SELECT fpbin AS y, LEAST(GREATEST(woba10, 0.0), 1.0) AS p,
                  LAG(fpbin) OVER (ORDER BY bat_id, game_key, game_id) AS y0,
                  LAG(LEAST(GREATEST(woba10, 0.0), 1.0)) OVER (ORDER BY bat_id, game_key, game_id) AS p0
           FROM {{model_frame}} AS m),
c AS (SELECT CAST(SUM(CASE WHEN p0 IS NOT NULL AND p <> p0 AND (y = y0 OR sign(y - y0) = sign(p - p0)) THEN 1 ELSE 0 END) AS BIGINT) AS concordant,
             CAST(SUM(CASE WHEN p0 IS NOT NULL AND p <> p0 AND y <> y0 AND sign(y - y0) <> sign(p - p0) THEN 1 ELSE 0 END) AS BIGINT) AS discordant
      FROM s)
SELECT concordant, discordant,
       CAST(concordant - discordant AS DOUBLE) / NULLIF(CAST(concordant + discordant AS DOUBLE), 0) AS concordance FROM c
