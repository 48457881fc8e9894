-- Days from the approving decision (date inside the decision text) to the issue date, per issue year.
WITH d AS (
  SELECT CAST(year(ngaycapsodangky) AS INT) AS year,
         CAST(ngaycapsodangky AS DATE)
           - CAST(try_strptime(regexp_extract(soquyetdinh, 'ngày ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y') AS DATE)
           AS lag
  FROM pharmaceutical_data WHERE ngaycapsodangky IS NOT NULL)
SELECT year, CAST(count(*) AS BIGINT) AS registrations, CAST(count(lag) AS BIGINT) AS decided,
       CAST(avg(lag) AS DOUBLE) AS mean_lag_days, CAST(max(lag) AS INT) AS max_lag_days
FROM d GROUP BY 1
