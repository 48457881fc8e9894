-- Per manufacturer: records, distinct sites and countries, issue range.
SELECT tencongtysanxuat AS manufacturer, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(DISTINCT diachisanxuat) AS BIGINT) AS sites, CAST(count(DISTINCT nuocsanxuat) AS BIGINT) AS countries,
       min(ngaycapsodangky) AS first_issued, max(ngaycapsodangky) AS last_issued
FROM pharmaceutical_data WHERE tencongtysanxuat IS NOT NULL GROUP BY 1
