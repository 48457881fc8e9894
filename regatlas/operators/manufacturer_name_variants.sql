-- Name keys (case and spacing folded) with several exact spellings.
WITH k AS (
  SELECT regexp_replace(regexp_replace(lower(tencongtysanxuat), '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+', ' ', 'g'), '^[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+|[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+$', '', 'g') AS name_key,
         tencongtysanxuat
  FROM pharmaceutical_data WHERE tencongtysanxuat IS NOT NULL)
SELECT name_key, CAST(count(DISTINCT tencongtysanxuat) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS registrations
FROM k GROUP BY 1 HAVING count(DISTINCT tencongtysanxuat) >= 2
