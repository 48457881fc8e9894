-- Records and distinct manufacturers per normalised active ingredient.
WITH items AS (
  SELECT row_number() OVER () AS rid, tencongtysanxuat,
         unnest(string_split(hoatchat, ';')) AS item
  FROM pharmaceutical_data WHERE hoatchat IS NOT NULL
), stripped AS (
  SELECT rid, tencongtysanxuat, regexp_replace(item, '^[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+|[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+$', '', 'g') AS item FROM items
), named AS (
  SELECT DISTINCT rid, tencongtysanxuat,
         lower(regexp_replace(regexp_replace(item, '(^| )[0-9][^ ]*$', ''), '^[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+|[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ]+$', '', 'g')) AS ingredient
  FROM stripped WHERE item <> ''
)
SELECT ingredient, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(DISTINCT tencongtysanxuat) AS BIGINT) AS manufacturers
FROM named GROUP BY 1
