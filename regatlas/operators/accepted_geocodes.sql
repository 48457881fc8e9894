-- Resolved addresses with non-zero real coordinates and their location text.
WITH parts AS (
  SELECT id, diachisanxuat, nuocsanxuat,
         list_filter(list_transform(string_split(diachisanxuat, ','),
                                    lambda p: regexp_replace(p, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
                     lambda p: p <> '') AS parts,
         regexp_replace(split_part(nuocsanxuat, '/', 1), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country
  FROM manufacturing_addresses
), idx AS (
  SELECT id, parts, country, unnest(generate_series(1, len(parts))) AS i FROM parts
), cands AS (
  SELECT id AS address_id, CAST(i - 1 AS INT) AS priority,
         array_to_string(list_slice(parts, i, len(parts)), ', ') AS place, false AS is_country FROM idx
  UNION ALL
  SELECT id, CAST(len(parts) AS INT), country, true FROM parts WHERE country IS NOT NULL AND country <> ''
), places AS (
  SELECT place, latitude, longitude FROM gazetteer
  UNION ALL SELECT place, latitude, longitude FROM localities
), hits AS (
  SELECT c.address_id, c.priority, c.place, p.latitude, p.longitude, c.is_country,
         row_number() OVER (PARTITION BY c.address_id ORDER BY c.priority) AS rn
  FROM cands c JOIN places p ON p.place = c.place
), resolved AS (
  SELECT a.id AS address_id, a.diachisanxuat, a.nuocsanxuat, h.place, h.priority, h.latitude, h.longitude,
         h.is_country
  FROM manufacturing_addresses a LEFT JOIN hits h ON h.address_id = a.id AND h.rn = 1
), accepted AS (
  SELECT address_id, diachisanxuat, nuocsanxuat, latitude, longitude,
         CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS location
  FROM resolved
  WHERE isfinite(latitude) AND isfinite(longitude) AND latitude <> 0 AND longitude <> 0
)
SELECT * FROM accepted
