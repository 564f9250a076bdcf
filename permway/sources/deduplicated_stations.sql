-- Stations without a lower-id candidate of the same name or within 0.001 degrees (brute force).
WITH c AS ({station_candidates})
SELECT a.station_id, a.name, a.lon, a.lat FROM c a
WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.station_id < a.station_id AND (
    b.name = a.name
    OR sqrt((b.lon - a.lon) * (b.lon - a.lon) + (b.lat - a.lat) * (b.lat - a.lat)) <= 0.001))
