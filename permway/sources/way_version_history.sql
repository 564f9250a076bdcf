-- Per rail way: fetches, first and last version, changed tag names and whether geometry changed.
WITH rows AS (
  SELECT DISTINCT ON (way_id, fetched_at) * FROM rail_ways WHERE tags['railway'] = 'rail'
),
ends AS (
  SELECT way_id, count(*) AS n_fetches,
         arg_min(version, fetched_at) AS first_version, arg_max(version, fetched_at) AS last_version,
         arg_min(tags, fetched_at) AS t0, arg_max(tags, fetched_at) AS t1,
         arg_min(geometry, fetched_at) AS g0, arg_max(geometry, fetched_at) AS g1
  FROM rows GROUP BY way_id
)
SELECT way_id, CAST(n_fetches AS INTEGER) AS n_fetches, first_version, last_version,
  list_sort(list_filter(list_distinct(map_keys(t0) || map_keys(t1)),
                        lambda k: t0[k] IS DISTINCT FROM t1[k])) AS changed_tags,
  g0 IS DISTINCT FROM g1 AS geometry_changed
FROM ends
