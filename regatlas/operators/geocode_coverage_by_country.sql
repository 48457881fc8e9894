-- Registrations with an address per manufacturing country, and those the map can place.
WITH keys AS (SELECT DISTINCT trim(lower(diachisanxuat), ' ') AS k FROM geocoded_addresses
              WHERE location IS NOT NULL AND isfinite(latitude) AND isfinite(longitude))
SELECT r.nuocsanxuat AS site_country, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(k.k) AS BIGINT) AS located, CAST(count(k.k) AS DOUBLE) / count(*) AS share
FROM pharmaceutical_data r LEFT JOIN keys k ON k.k = trim(lower(r.diachisanxuat), ' ')
WHERE r.diachisanxuat IS NOT NULL GROUP BY 1
