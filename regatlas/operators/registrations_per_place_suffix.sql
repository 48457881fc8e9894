-- Registrations under every suffix of their address.
WITH p AS (
  SELECT list_filter(list_transform(string_split(diachisanxuat, ','),
                                    lambda x: regexp_replace(x, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
                     lambda x: x <> '') AS parts
  FROM pharmaceutical_data WHERE diachisanxuat IS NOT NULL
), s AS (SELECT parts, unnest(generate_series(1, len(parts))) AS i FROM p)
SELECT array_to_string(list_slice(parts, i, len(parts)), ', ') AS place, CAST(count(*) AS BIGINT) AS registrations
FROM s GROUP BY 1
