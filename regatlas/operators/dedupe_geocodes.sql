-- One usable geocode per address key, the row with the lowest id.
WITH u AS (
  SELECT trim(lower(diachisanxuat), ' ') AS address_key, address_id, diachisanxuat, latitude, longitude, location,
         row_number() OVER (PARTITION BY trim(lower(diachisanxuat), ' ') ORDER BY address_id) AS rn
  FROM geocoded_addresses
  WHERE location IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
)
SELECT address_key, address_id, diachisanxuat, latitude, longitude, location FROM u WHERE rn = 1
