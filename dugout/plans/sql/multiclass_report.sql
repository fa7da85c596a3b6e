-- Precision, recall and F1 of forecasting a batter's points class by that of the previous game.
WITH c AS (
  SELECT *, CASE WHEN fantasypoints = 0 THEN 'none' WHEN fantasypoints < 6 THEN 'low' WHEN fantasypoints < 12 THEN 'mid' ELSE 'high' END AS actual
  FROM {{batter_game_facts}} AS f WHERE fantasypoints IS NOT NULL
), p AS (
  SELECT actual, COALESCE(gamepa, 0) AS w, LAG(actual) OVER (PARTITION BY bat_id, pit_hand_cd, year_id ORDER BY game_key, game_id, bat_hand_cd) AS predicted FROM c
), n AS (
  SELECT label, COALESCE(SUM(w) FILTER (actual = label AND predicted = label), 0) AS tp, COALESCE(SUM(w) FILTER (actual <> label AND predicted = label), 0) AS fp,
         COALESCE(SUM(w) FILTER (actual = label AND predicted <> label), 0) AS fn
  FROM (VALUES ('none'), ('low'), ('mid'), ('high')) AS l(label) LEFT JOIN p ON p.predicted IS NOT NULL GROUP BY label
), r AS (
  SELECT label, COALESCE(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0) AS precision, COALESCE(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0) AS recall, tp + fn AS support
  FROM (SELECT * FROM n UNION ALL SELECT 'micro', SUM(tp), SUM(fp), SUM(fn) FROM n)
), s AS (
  SELECT label, precision, recall, COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1, CAST(support AS BIGINT) AS support FROM r
)
SELECT * FROM s
UNION ALL SELECT 'macro', AVG(precision), AVG(recall), AVG(f1), CAST(SUM(support) AS BIGINT) FROM s WHERE label <> 'micro'
UNION ALL SELECT 'weighted', COALESCE(SUM(precision * support) / NULLIF(SUM(support), 0), 0), COALESCE(SUM(recall * support) / NULLIF(SUM(support), 0), 0),
                 COALESCE(SUM(f1 * support) / NULLIF(SUM(support), 0), 0), CAST(SUM(support) AS BIGINT) FROM s WHERE label <> 'micro'
