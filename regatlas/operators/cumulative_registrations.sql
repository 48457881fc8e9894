-- Running total of registrations over issue years per registrant origin.
WITH c AS (SELECT CAST(year(ngaycapsodangky) AS INT) AS year, CASE WHEN lower(nuocdangky) = 'việt nam' THEN 'Trong nước' ELSE 'Nước ngoài' END AS registrant_origin, CAST(count(*) AS BIGINT) AS n
           FROM pharmaceutical_data WHERE ngaycapsodangky IS NOT NULL GROUP BY 1, 2)
SELECT year, registrant_origin, n AS registration_count,
       CAST(sum(n) OVER (PARTITION BY registrant_origin ORDER BY year) AS BIGINT) AS cumulative
FROM c
