-- Registrations and distinct manufacturers per one-degree cell.
WITH u AS (
  SELECT trim(lower(diachisanxuat), ' ') AS k, latitude, longitude,
         row_number() OVER (PARTITION BY trim(lower(diachisanxuat), ' ') ORDER BY address_id) AS rn
  FROM geocoded_addresses WHERE location IS NOT NULL AND isfinite(latitude) AND isfinite(longitude))
SELECT CAST(floor(u.latitude) AS INT) AS cell_lat, CAST(floor(u.longitude) AS INT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS registrations, CAST(count(DISTINCT r.tencongtysanxuat) AS BIGINT) AS manufacturers
FROM pharmaceutical_data r JOIN u ON u.rn = 1 AND u.k = trim(lower(r.diachisanxuat), ' ')
WHERE r.diachisanxuat IS NOT NULL GROUP BY 1, 2
