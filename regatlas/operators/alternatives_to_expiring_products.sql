-- Products of the same ingredients, strengths and dosage form that outlast each one expiring within six months.
WITH latest AS (
  SELECT sodangky, tenthuoc, hoatchat, dangbaoche, dongoi, ngaycapsodangky, ngayhethansodangky, congtydangky, nuocdangky, tencongtysanxuat, diachisanxuat, nuocsanxuat, phanloaithuocenum, tieuchuan, tuoitho, soquyetdinh, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sodangky ORDER BY ngaycapsodangky DESC NULLS LAST, loaded_at DESC NULLS LAST,
    sodangky DESC NULLS LAST, tenthuoc DESC NULLS LAST, hoatchat DESC NULLS LAST, dangbaoche DESC NULLS LAST, dongoi DESC NULLS LAST, ngaycapsodangky DESC NULLS LAST, ngayhethansodangky DESC NULLS LAST, congtydangky DESC NULLS LAST, nuocdangky DESC NULLS LAST, tencongtysanxuat DESC NULLS LAST, diachisanxuat DESC NULLS LAST, nuocsanxuat DESC NULLS LAST, phanloaithuocenum DESC NULLS LAST, tieuchuan DESC NULLS LAST, tuoitho DESC NULLS LAST, soquyetdinh DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
  FROM pharmaceutical_data WHERE sodangky IS NOT NULL) WHERE rn = 1
), products AS (
  SELECT sodangky, ngayhethansodangky AS expires_at, tencongtysanxuat,
         list_sort(list_distinct(list_filter(list_transform(string_split(hoatchat, ';'),
           lambda i: lower(regexp_replace(i, '^[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda i: i <> ''))) AS ingredients,
         lower(regexp_replace(dangbaoche, '^[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS form
  FROM latest WHERE hoatchat IS NOT NULL AND dangbaoche IS NOT NULL
), lasting AS (SELECT * FROM products WHERE expires_at > TIMESTAMP '2026-02-28')
SELECT p.sodangky, p.expires_at, count(l.sodangky) AS alternatives, count(DISTINCT l.tencongtysanxuat) AS manufacturers,
       first(l.sodangky ORDER BY l.expires_at DESC, l.sodangky) AS longest_valid
FROM products p LEFT JOIN lasting l ON l.ingredients = p.ingredients AND l.form = p.form
WHERE p.expires_at > TIMESTAMP '2025-08-31' AND p.expires_at <= TIMESTAMP '2026-02-28' AND len(p.ingredients) > 0
GROUP BY 1, 2
