-- Mean negative log-likelihood of the clipped score.
WITH s AS (SELECT fpbin AS y, LEAST(GREATEST(LEAST(GREATEST(woba10, 0.0), 1.0), 1e-15), 1 - 1e-15) AS p FROM {{model_frame}} AS m)
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM s
