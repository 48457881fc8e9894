-- GeoJSON point text per stored geocode with real coordinates.
SELECT address_id,
       '{"type": "Feature", "geometry": {"type": "Point", "coordinates": ['
         || regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '') || ', '
         || regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '') || ']}, "properties": {}}' AS geometry
FROM geocoded_addresses WHERE isfinite(latitude) AND isfinite(longitude)
