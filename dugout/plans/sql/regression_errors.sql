-- Squared and absolute errors of the stand-in prediction 10 x wOBA.
WITH s AS (SELECT fantasypoints AS a, 10 * woba10 AS p FROM {{model_frame}} AS m
           WHERE fantasypoints IS NOT NULL AND woba10 IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG((a - p) * (a - p)) AS mse, sqrt(AVG((a - p) * (a - p))) AS rmse,
       AVG(abs(a - p)) AS mae FROM s
