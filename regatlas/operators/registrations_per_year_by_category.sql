-- Records per issue year, category and manufacturing origin.
SELECT CAST(year(ngaycapsodangky) AS INT) AS year, phanloaithuocenum AS category_code,
       CASE WHEN nuocsanxuat = 'Việt Nam' THEN 'Trong nước' ELSE 'Nước ngoài' END AS manufacturing_origin,
       CAST(count(*) AS BIGINT) AS registrations
FROM pharmaceutical_data
WHERE ngaycapsodangky IS NOT NULL AND phanloaithuocenum IS NOT NULL AND nuocsanxuat IS NOT NULL
GROUP BY 1, 2, 3
