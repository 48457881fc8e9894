-- Address keys (lower-cased, ASCII spaces trimmed) shared by several dimension rows.
SELECT trim(lower(diachisanxuat), ' ') AS address_key, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(DISTINCT diachisanxuat) AS BIGINT) AS spellings,
       CAST(count(DISTINCT nuocsanxuat) AS BIGINT) AS countries, CAST(min(id) AS BIGINT) AS lowest_id
FROM manufacturing_addresses GROUP BY 1 HAVING count(*) >= 2
