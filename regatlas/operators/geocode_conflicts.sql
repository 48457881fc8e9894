-- Address keys whose usable geocodes disagree, with the largest distance between their points.
WITH u AS (SELECT trim(lower(diachisanxuat), ' ') AS k, latitude, longitude FROM geocoded_addresses
           WHERE location IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND diachisanxuat IS NOT NULL),
pts AS (SELECT DISTINCT k, latitude, longitude FROM u),
stats AS (SELECT k, count(*) AS n FROM u GROUP BY 1),
pairs AS (SELECT a.k, max(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))) AS max_km, count(DISTINCT (a.latitude, a.longitude)) AS points
          FROM pts a JOIN pts b ON a.k = b.k GROUP BY 1)
SELECT p.k AS address_key, CAST(s.n AS BIGINT) AS rows, CAST(p.points AS BIGINT) AS points, p.max_km
FROM pairs p JOIN stats s USING (k) WHERE p.points >= 2
