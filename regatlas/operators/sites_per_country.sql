-- Geocoded sites and distinct points per exact manufacturing country.
SELECT nuocsanxuat AS site_country, CAST(count(*) AS BIGINT) AS sites,
       CAST(count(DISTINCT (latitude, longitude)) AS BIGINT) AS points
FROM geocoded_addresses WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY 1
