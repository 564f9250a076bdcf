-- Gap-filled 5 m cells: empty cells take the inverse-distance mean of the nearest valid cell
-- left, right, above and below within 100 pixels (sliding max/min frames, then joins).
WITH cells AS ({lidar_cells}),
valid AS (SELECT * FROM cells WHERE z IS NOT NULL),
g AS (
  SELECT sheet, CAST(floor((max(x) - min(x)) / 5) AS INTEGER) + 1 AS w,
         CAST(floor((max(y) - min(y)) / 5) AS INTEGER) + 1 AS h
  FROM lidar_points GROUP BY sheet
),
grid AS (SELECT g.sheet, CAST(r.row AS INTEGER) AS row, CAST(c.col AS INTEGER) AS col
         FROM g, range(g.h) AS r(row), range(g.w) AS c(col)),
full_grid AS (SELECT grid.sheet, grid.row, grid.col, valid.z FROM grid LEFT JOIN valid USING (sheet, row, col)),
nb AS (
  SELECT *,
    max(CASE WHEN z IS NOT NULL THEN col END) OVER (PARTITION BY sheet, row ORDER BY col
        ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS lc,
    min(CASE WHEN z IS NOT NULL THEN col END) OVER (PARTITION BY sheet, row ORDER BY col
        ROWS BETWEEN 1 FOLLOWING AND 100 FOLLOWING) AS rc,
    max(CASE WHEN z IS NOT NULL THEN row END) OVER (PARTITION BY sheet, col ORDER BY row
        ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS ur,
    min(CASE WHEN z IS NOT NULL THEN row END) OVER (PARTITION BY sheet, col ORDER BY row
        ROWS BETWEEN 1 FOLLOWING AND 100 FOLLOWING) AS dr
  FROM full_grid
),
j AS (
  SELECT nb.sheet, nb.row, nb.col, nb.z,
    coalesce(l.z / CAST(nb.col - nb.lc AS DOUBLE), 0) + coalesce(r.z / CAST(nb.rc - nb.col AS DOUBLE), 0)
      + coalesce(u.z / CAST(nb.row - nb.ur AS DOUBLE), 0) + coalesce(d.z / CAST(nb.dr - nb.row AS DOUBLE), 0) AS num,
    coalesce(1.0 / CAST(nb.col - nb.lc AS DOUBLE), 0) + coalesce(1.0 / CAST(nb.rc - nb.col AS DOUBLE), 0)
      + coalesce(1.0 / CAST(nb.row - nb.ur AS DOUBLE), 0) + coalesce(1.0 / CAST(nb.dr - nb.row AS DOUBLE), 0) AS den
  FROM nb
  LEFT JOIN valid l ON l.sheet = nb.sheet AND l.row = nb.row AND l.col = nb.lc
  LEFT JOIN valid r ON r.sheet = nb.sheet AND r.row = nb.row AND r.col = nb.rc
  LEFT JOIN valid u ON u.sheet = nb.sheet AND u.col = nb.col AND u.row = nb.ur
  LEFT JOIN valid d ON d.sheet = nb.sheet AND d.col = nb.col AND d.row = nb.dr
)
SELECT sheet, row, col, CASE WHEN z IS NOT NULL THEN z ELSE num / den END AS z, z IS NULL AS filled
FROM j WHERE z IS NOT NULL OR den > 0
