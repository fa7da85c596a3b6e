-- Exact AUC from average ranks of the clipped score (ties count one half).
WITH s AS (SELECT fpbin AS y, LEAST(GREATEST(woba10, 0.0), 1.0) AS p FROM {{model_frame}} AS m),
r AS (SELECT y, (RANK() OVER (ORDER BY p) + COUNT(*) OVER (PARTITION BY p) - 1 + RANK() OVER (ORDER BY p)) / 2.0 AS rk FROM s),
t AS (SELECT CAST(SUM(y) AS BIGINT) AS n1, CAST(COUNT(*) - SUM(y) AS BIGINT) AS n0,
             SUM(CASE WHEN y = 1 THEN rk ELSE 0 END) AS rs FROM r)
SELECT n1 AS positives, n0 AS negatives,
       CASE WHEN n1 > 0 AND n0 > 0 THEN (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0) END AS auc,
       CASE WHEN n1 > 0 AND n0 > 0 THEN 2 * (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0) - 1 END AS gini
FROM t
