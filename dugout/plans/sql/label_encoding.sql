-- Park ids coded 0..k-1 in sorted order; NULL stays NULL.
SELECT g.game_id, g.park_id, CAST(c.park_code AS INTEGER) AS park_code
FROM games AS g
LEFT JOIN (SELECT park_id, ROW_NUMBER() OVER (ORDER BY park_id) - 1 AS park_code
           FROM (SELECT DISTINCT park_id FROM games WHERE park_id IS NOT NULL) AS d) AS c
  ON g.park_id = c.park_id
