-- Tag values of loaded ways that fail their declared type or length.
WITH rail AS (
  SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY fetched_at) AS rn
  FROM rail_ways WHERE tags['railway'] = 'rail'
),
f AS (SELECT * FROM rail WHERE rn = 1),
t AS (
  SELECT way_id, n AS tag_name, tags[n] AS tag_value
  FROM f, (VALUES ('electrified'), ('voltage'), ('gauge'), ('maxspeed'), ('tracks'), ('usage')) AS v(n)
)
SELECT way_id, tag_name, tag_value,
  CASE WHEN tag_name IN ('voltage', 'maxspeed', 'tracks') THEN 'not_integer' ELSE 'too_long' END AS problem
FROM t
WHERE tag_value IS NOT NULL AND (
  (tag_name IN ('voltage', 'maxspeed', 'tracks')
     AND NOT regexp_matches(regexp_replace(tag_value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$'))
  OR (tag_name IN ('electrified', 'gauge', 'usage') AND length(tag_value) > 20))
