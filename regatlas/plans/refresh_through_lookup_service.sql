-- What becomes of each pending address when a flaky service is asked for all but the known misses.
WITH every_pair AS (
  SELECT id, diachisanxuat, nuocsanxuat FROM manufacturing_addresses
  UNION ALL
  SELECT -row_number() OVER (), diachisanxuat, nuocsanxuat FROM (
    SELECT diachisanxuat, nuocsanxuat FROM pharmaceutical_data
    WHERE diachisanxuat IS NOT NULL AND nuocsanxuat IS NOT NULL
    EXCEPT SELECT diachisanxuat, nuocsanxuat FROM manufacturing_addresses)
), latest_miss AS (
  SELECT diachisanxuat, nuocsanxuat, max_by(reason, missed_at) AS reason FROM geocode_misses GROUP BY 1, 2
), pending AS (
  SELECT e.*, coalesce(l.reason = 'not_found', false) AS known
  FROM every_pair e LEFT JOIN latest_miss l USING (diachisanxuat, nuocsanxuat)
  WHERE NOT EXISTS (SELECT 1 FROM geocoded_addresses g WHERE g.address_id = e.id)
), parts AS (
  SELECT id, diachisanxuat, nuocsanxuat,
         list_filter(list_transform(string_split(diachisanxuat, ','),
                                    lambda p: regexp_replace(p, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
                     lambda p: p <> '') AS parts,
         regexp_replace(split_part(nuocsanxuat, '/', 1), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country
  FROM pending WHERE NOT known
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
         (a.o1 IN ('timeout', 'error')
          OR (NOT c.is_country AND a.o1 IN ('timeout', 'empty') AND a.o2 IN ('timeout', 'error'))) AS faulty,
         (a.o1 = 'hit' OR (NOT c.is_country AND a.o1 IN ('timeout', 'empty') AND a.o2 = 'hit')) AS hit
  FROM cands c JOIN answers a ON a.place = c.place
), first_hit AS (
  SELECT address_id, min(priority) AS hp FROM tried WHERE hit GROUP BY 1
), used AS (
  SELECT t.address_id, sum(t.calls) AS calls, bool_or(t.faulty) AS faulty,
         max(t.latitude) FILTER (t.priority = f.hp) AS latitude, max(t.longitude) FILTER (t.priority = f.hp) AS longitude
  FROM tried t LEFT JOIN first_hit f ON f.address_id = t.address_id
  WHERE f.hp IS NULL OR t.priority <= f.hp GROUP BY 1
), judged AS (
  SELECT p.*, coalesce(u.calls, 0) AS calls, coalesce(u.faulty, false) AS faulty, u.latitude, u.longitude,
         coalesce(u.latitude <> 0 AND u.longitude <> 0, false) AS found
  FROM pending p LEFT JOIN used u ON u.address_id = p.id
)
SELECT diachisanxuat, nuocsanxuat,
       CASE WHEN known THEN 'known_miss' WHEN found THEN 'found' WHEN faulty THEN 'failed' ELSE 'not_found' END AS outcome,
       CAST(calls AS INT) AS calls, CASE WHEN found THEN latitude END AS latitude, CASE WHEN found THEN longitude END AS longitude
FROM judged
