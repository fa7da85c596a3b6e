-- One row per tracking id; an id system with disagreeing values gives NULL and a conflict.
SELECT CAST(key_mlbam AS BIGINT) AS key_mlbam,
       CASE WHEN COUNT(DISTINCT key_retro) = 1 THEN MAX(key_retro) END AS key_retro,
       CASE WHEN COUNT(DISTINCT key_bbref) = 1 THEN MAX(key_bbref) END AS key_bbref,
       CAST(COUNT(*) AS BIGINT) AS register_rows,
       CAST((COUNT(DISTINCT key_retro) > 1)::INTEGER + (COUNT(DISTINCT key_bbref) > 1)::INTEGER AS INTEGER) AS conflicts
FROM player_register
WHERE key_mlbam IS NOT NULL
GROUP BY key_mlbam
