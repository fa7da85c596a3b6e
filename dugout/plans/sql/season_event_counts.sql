-- Running season counts per batter in chronological order.
SELECT year_id, game_id, seq_events, bat_id,
       CAST(SUM(CASE WHEN event_cd = 14 THEN 1 ELSE 0 END) OVER s AS BIGINT) AS ubb,
       CAST(SUM(CASE WHEN event_cd = 15 THEN 1 ELSE 0 END) OVER s AS BIGINT) AS ibb,
       CAST(SUM(CASE WHEN event_cd = 16 THEN 1 ELSE 0 END) OVER s AS BIGINT) AS hbp,
       CAST(SUM(CASE WHEN event_cd = 20 THEN 1 ELSE 0 END) OVER s AS BIGINT) AS singles,
       CAST(SUM(CASE WHEN event_cd = 21 THEN 1 ELSE 0 END) OVER s AS BIGINT) AS doubles,
       CAST(SUM(CASE WHEN event_cd = 22 THEN 1 ELSE 0 END) OVER s AS BIGINT) AS triples,
       CAST(SUM(CASE WHEN event_cd = 23 THEN 1 ELSE 0 END) OVER s AS BIGINT) AS hr,
       CAST(SUM(CASE WHEN event_cd IN (21, 22, 23) THEN 1 ELSE 0 END) OVER s AS BIGINT) AS xbh
FROM {{feature_plays}} AS fp
WINDOW s AS (PARTITION BY bat_id, year_id ORDER BY game_key, game_id, seq_events
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
