-- Records whose expiry lies strictly after midnight of the reporting date.
SELECT CAST(count(*) FILTER (WHERE ngayhethansodangky > TIMESTAMP '2025-08-31 00:00:00') AS BIGINT) AS valid_count
FROM pharmaceutical_data
