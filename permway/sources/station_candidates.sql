-- Named station, halt and stop nodes, first fetch per node.
SELECT node_id AS station_id, tags['name'] AS name, lon, lat
FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY fetched_at) AS rn
  FROM station_nodes
  WHERE tags IS NOT NULL AND tags['railway'] IN ('station', 'halt', 'stop') AND tags['name'] IS NOT NULL
) WHERE rn = 1
