-- Mean score and positive share per tenth of the score range.
WITH s AS (SELECT fpbin AS y, LEAST(GREATEST(woba10, 0.0), 1.0) AS p FROM {{model_frame}} AS m)
SELECT CAST(LEAST(floor(p * 10), 9) AS INTEGER) AS bin, AVG(p) AS mean_score, AVG(y) AS positive_share,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM s GROUP BY 1
