-- Expiries per calendar month, with those of domestic registrants.
SELECT CAST(year(ngayhethansodangky) AS INT) AS expiry_year, CAST(month(ngayhethansodangky) AS INT) AS expiry_month,
       CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(*) FILTER (WHERE lower(nuocdangky) = 'việt nam') AS BIGINT) AS domestic
FROM pharmaceutical_data WHERE ngayhethansodangky IS NOT NULL GROUP BY 1, 2
