-- Nearest locality of every usable stored geocode; ties to the smallest place.
WITH d AS (
  SELECT g.address_id, l.place, l.level, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(l.latitude) - radians(g.latitude)) / 2), 2) + cos(radians(g.latitude)) * cos(radians(l.latitude)) * pow(sin((radians(l.longitude) - radians(g.longitude)) / 2), 2)))) AS distance_km
  FROM geocoded_addresses g, localities l WHERE isfinite(g.latitude) AND isfinite(g.longitude)
)
SELECT address_id, place, level, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY distance_km, place) AS rn FROM d) WHERE rn = 1
