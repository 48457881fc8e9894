-- Registrant companies and the manufacturers they register products for.
SELECT congtydangky AS registrant, tencongtysanxuat AS manufacturer, CAST(count(*) AS BIGINT) AS registrations,
       min(ngaycapsodangky) AS first_issued, max(ngaycapsodangky) AS last_issued,
       congtydangky = tencongtysanxuat AS same_company
FROM pharmaceutical_data WHERE congtydangky IS NOT NULL AND tencongtysanxuat IS NOT NULL GROUP BY 1, 2
