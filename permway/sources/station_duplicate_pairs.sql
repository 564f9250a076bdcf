-- Every (removed, lower id) station pair matching by exact name or within 0.001 degrees (brute force).
WITH c AS ({station_candidates})
SELECT a.station_id AS removed_id, b.station_id AS by_id,
  a.name = b.name AS same_name,
  sqrt((b.lon - a.lon) * (b.lon - a.lon) + (b.lat - a.lat) * (b.lat - a.lat)) <= 0.001 AS near,
  sqrt((b.lon - a.lon) * (b.lon - a.lon) + (b.lat - a.lat) * (b.lat - a.lat)) AS distance
FROM c a JOIN c b ON b.station_id < a.station_id
WHERE a.name = b.name OR sqrt((b.lon - a.lon) * (b.lon - a.lon) + (b.lat - a.lat) * (b.lat - a.lat)) <= 0.001
