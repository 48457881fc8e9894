-- Stored geocodes over 1500 km from their country's reference point.
WITH g AS (
  SELECT address_id, latitude, longitude,
         regexp_replace(split_part(nuocsanxuat, '/', 1), '^[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+|[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+$', '', 'g') AS country_place
  FROM geocoded_addresses WHERE isfinite(latitude) AND isfinite(longitude) AND nuocsanxuat IS NOT NULL
), d AS (
  SELECT g.address_id, g.country_place, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(l.latitude) - radians(g.latitude)) / 2), 2) + cos(radians(g.latitude)) * cos(radians(l.latitude)) * pow(sin((radians(l.longitude) - radians(g.longitude)) / 2), 2)))) AS distance_km
  FROM g JOIN localities l ON l.level = 'country' AND l.place = g.country_place
)
SELECT * FROM d WHERE distance_km > 1500
