-- Year-over-year change of registrations per registrant origin.
WITH c AS (SELECT CAST(year(ngaycapsodangky) AS INT) AS year, CASE WHEN lower(nuocdangky) = 'việt nam' THEN 'Trong nước' ELSE 'Nước ngoài' END AS registrant_origin, CAST(count(*) AS BIGINT) AS n
           FROM pharmaceutical_data WHERE ngaycapsodangky IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.registrant_origin, a.n AS registration_count, b.n AS previous_count, a.n - b.n AS change
FROM c a LEFT JOIN c b ON b.year = a.year - 1 AND b.registrant_origin = a.registrant_origin
