-- Per LiDAR sheet: rows, distinct points, repeats, extent, height range and zero heights.
WITH p AS (SELECT sheet, seq, count(*) AS n, min(x) AS x, min(y) AS y, min(z) AS z FROM lidar_points GROUP BY sheet, seq)
SELECT sheet, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_points, (sum(n) - count(*))::BIGINT AS n_repeated,
  min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, min(z) AS min_z, max(z) AS max_z,
  count(*) FILTER (WHERE z = 0)::BIGINT AS n_zero
FROM p GROUP BY sheet
