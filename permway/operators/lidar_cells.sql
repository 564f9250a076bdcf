-- LiDAR points burnt into 5 m cells per sheet: highest seq wins, height 0 is nodata.
WITH pts AS (SELECT DISTINCT sheet, seq, x, y, z FROM lidar_points),
g AS (SELECT sheet, min(x) AS ulx, max(y) AS uly FROM pts GROUP BY sheet),
c AS (
  SELECT p.sheet, CAST(floor((g.uly - p.y) / 5) AS INTEGER) AS row, CAST(floor((p.x - g.ulx) / 5) AS INTEGER) AS col,
         p.seq, p.z
  FROM pts p JOIN g USING (sheet)
)
SELECT sheet, row, col, nullif(arg_max(z, seq), 0) AS z, CAST(count(*) AS INTEGER) AS n_points
FROM c GROUP BY sheet, row, col
