-- Records valid on the reporting date per exact manufacturing country.
SELECT nuocsanxuat AS site_country, CAST(count(*) AS BIGINT) AS valid
FROM pharmaceutical_data WHERE ngayhethansodangky > TIMESTAMP '2025-08-31 00:00:00' GROUP BY 1
