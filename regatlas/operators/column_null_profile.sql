-- Nulls, blank strings and distinct values per column of the export.
SELECT 'sodangky' AS column_name, CAST(count(*) FILTER (WHERE sodangky IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(sodangky, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT sodangky) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'tenthuoc' AS column_name, CAST(count(*) FILTER (WHERE tenthuoc IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(tenthuoc, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT tenthuoc) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'hoatchat' AS column_name, CAST(count(*) FILTER (WHERE hoatchat IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(hoatchat, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT hoatchat) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'dangbaoche' AS column_name, CAST(count(*) FILTER (WHERE dangbaoche IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(dangbaoche, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT dangbaoche) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'dongoi' AS column_name, CAST(count(*) FILTER (WHERE dongoi IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(dongoi, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT dongoi) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'ngaycapsodangky' AS column_name, CAST(count(*) FILTER (WHERE ngaycapsodangky IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT ngaycapsodangky) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'ngayhethansodangky' AS column_name, CAST(count(*) FILTER (WHERE ngayhethansodangky IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT ngayhethansodangky) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'congtydangky' AS column_name, CAST(count(*) FILTER (WHERE congtydangky IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(congtydangky, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT congtydangky) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'nuocdangky' AS column_name, CAST(count(*) FILTER (WHERE nuocdangky IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(nuocdangky, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT nuocdangky) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'tencongtysanxuat' AS column_name, CAST(count(*) FILTER (WHERE tencongtysanxuat IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(tencongtysanxuat, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT tencongtysanxuat) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'diachisanxuat' AS column_name, CAST(count(*) FILTER (WHERE diachisanxuat IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(diachisanxuat, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT diachisanxuat) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'nuocsanxuat' AS column_name, CAST(count(*) FILTER (WHERE nuocsanxuat IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(nuocsanxuat, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT nuocsanxuat) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'phanloaithuocenum' AS column_name, CAST(count(*) FILTER (WHERE phanloaithuocenum IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT phanloaithuocenum) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'tieuchuan' AS column_name, CAST(count(*) FILTER (WHERE tieuchuan IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(tieuchuan, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT tieuchuan) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'tuoitho' AS column_name, CAST(count(*) FILTER (WHERE tuoitho IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(tuoitho, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT tuoitho) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'soquyetdinh' AS column_name, CAST(count(*) FILTER (WHERE soquyetdinh IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(soquyetdinh, '[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000} ,]*')) AS BIGINT) AS blank_count, CAST(count(DISTINCT soquyetdinh) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT loaded_at) AS BIGINT) AS distinct_count
FROM pharmaceutical_data
