-- Ten manufacturers with most records issued in each year.
WITH c AS (SELECT CAST(year(ngaycapsodangky) AS INT) AS year, tencongtysanxuat AS manufacturer,
                  CAST(count(*) AS BIGINT) AS registration_count
           FROM pharmaceutical_data WHERE ngaycapsodangky IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY registration_count DESC,
                                                      manufacturer ASC NULLS LAST) AS BIGINT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
