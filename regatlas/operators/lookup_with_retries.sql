-- Fallback lookup against a flaky service: retries after timeout or empty answers, none after errors.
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
), answers AS (
  SELECT c.place, p.latitude, p.longitude,
         coalesce(f1.outcome, CASE WHEN p.place IS NOT NULL THEN 'hit' ELSE 'empty' END) AS o1,
         coalesce(f2.outcome, CASE WHEN p.place IS NOT NULL THEN 'hit' ELSE 'empty' END) AS o2
  FROM (SELECT DISTINCT place FROM cands) c
  LEFT JOIN places p ON p.place = c.place
  LEFT JOIN (SELECT DISTINCT place, attempt, outcome FROM geocoder_faults) f1 ON f1.place = c.place AND f1.attempt = 1
  LEFT JOIN (SELECT DISTINCT place, attempt, outcome FROM geocoder_faults) f2 ON f2.place = c.place AND f2.attempt = 2
), tried AS (
  SELECT c.address_id, c.priority, c.place, a.latitude, a.longitude,
         CASE WHEN NOT c.is_country AND a.o1 IN ('timeout', 'empty') THEN 2 ELSE 1 END AS calls,
         (a.o1 = 'hit' OR (NOT c.is_country AND a.o1 IN ('timeout', 'empty') AND a.o2 = 'hit')) AS hit
  FROM cands c JOIN answers a ON a.place = c.place
), first_hit AS (
  SELECT address_id, min(priority) AS hp FROM tried WHERE hit GROUP BY 1
)
SELECT m.id AS address_id,
       CAST(coalesce((SELECT sum(t.calls) FROM tried t WHERE t.address_id = m.id
                        AND (f.hp IS NULL OR t.priority <= f.hp)), 0) AS INT) AS calls,
       t.place, t.priority, t.latitude, t.longitude
FROM manufacturing_addresses m
LEFT JOIN first_hit f ON f.address_id = m.id
LEFT JOIN tried t ON t.address_id = m.id AND t.priority = f.hp
