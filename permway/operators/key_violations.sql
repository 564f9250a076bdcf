-- Key values held by two or more rows of a raw table, with the count of distinct whole rows.
SELECT 'rail_ways' AS table_name, way_id AS key_value, count(*)::BIGINT AS n_rows,
       count(DISTINCT (fetched_at, version, edited_at, tags, geometry))::BIGINT AS n_distinct
FROM rail_ways WHERE way_id IS NOT NULL GROUP BY way_id HAVING count(*) >= 2
UNION ALL
SELECT 'rail_relations', relation_id, count(*), count(DISTINCT (fetched_at, tags, members))
FROM rail_relations WHERE relation_id IS NOT NULL GROUP BY relation_id HAVING count(*) >= 2
UNION ALL
SELECT 'station_nodes', node_id, count(*), count(DISTINCT (lat, lon, tags, fetched_at))
FROM station_nodes WHERE node_id IS NOT NULL GROUP BY node_id HAVING count(*) >= 2
UNION ALL
SELECT 'survey_routes', route_id, count(*),
       count(DISTINCT (feature_id, description, survey_year, abbrev, loaded_at, geom))
FROM survey_routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) >= 2
UNION ALL
SELECT 'dtm_tiles', rid, count(*), count(DISTINCT (ulx, uly, scale_x, scale_y, width, height, "values"))
FROM dtm_tiles WHERE rid IS NOT NULL GROUP BY rid HAVING count(*) >= 2
