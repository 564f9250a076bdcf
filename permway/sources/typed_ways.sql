-- The ways table: first-fetched rail ways with six typed tag columns.
WITH rail AS (
  SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY fetched_at) AS rn
  FROM rail_ways WHERE tags['railway'] = 'rail'
),
f AS (SELECT * FROM rail WHERE rn = 1)
SELECT way_id,
  CASE WHEN length(tags['electrified']) <= 20 THEN tags['electrified'] END AS electrified,
  CASE WHEN regexp_matches(regexp_replace(tags['voltage'], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(tags['voltage'], '^\s+|\s+$', '', 'g') AS INTEGER) END AS voltage,
  CASE WHEN length(tags['gauge']) <= 20 THEN tags['gauge'] END AS gauge,
  CASE WHEN regexp_matches(regexp_replace(tags['maxspeed'], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(tags['maxspeed'], '^\s+|\s+$', '', 'g') AS INTEGER) END AS maxspeed,
  CASE WHEN regexp_matches(regexp_replace(tags['tracks'], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(tags['tracks'], '^\s+|\s+$', '', 'g') AS INTEGER) END AS tracks,
  CASE WHEN length(tags['usage']) <= 20 THEN tags['usage'] END AS usage,
  list_transform(geometry, lambda p: {'x': p.lon, 'y': p.lat}) AS geom
FROM f
