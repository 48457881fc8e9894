-- Every suffix of each dimension address, longest first.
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
)
SELECT address_id, priority, place FROM cands WHERE NOT is_country
