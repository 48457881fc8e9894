-- Each manufacturer's share of its registrant origin's records.
WITH c AS (SELECT tencongtysanxuat AS manufacturer, CASE WHEN lower(nuocdangky) = 'việt nam' THEN 'Trong nước' ELSE 'Nước ngoài' END AS registrant_origin, count(*) AS n
           FROM pharmaceutical_data GROUP BY 1, 2)
SELECT manufacturer, registrant_origin, CAST(n AS BIGINT) AS registration_count,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY registrant_origin) AS share
FROM c
