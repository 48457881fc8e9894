-- Records expiring within six months of the reporting date, per manufacturer.
SELECT tencongtysanxuat AS manufacturer, CAST(count(*) AS BIGINT) AS expiring, min(ngayhethansodangky) AS first_expiry
FROM pharmaceutical_data
WHERE ngayhethansodangky > TIMESTAMP '2025-08-31 00:00:00' AND ngayhethansodangky <= TIMESTAMP '2026-02-28 00:00:00'
GROUP BY 1
