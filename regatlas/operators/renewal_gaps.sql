-- Gap in days between each validity period's end and the next issue of the same registration number.
WITH p AS (SELECT DISTINCT sodangky, ngaycapsodangky, ngayhethansodangky FROM pharmaceutical_data
           WHERE sodangky IS NOT NULL AND ngaycapsodangky IS NOT NULL)
SELECT sodangky AS registration_no, ngaycapsodangky AS issued_at, ngayhethansodangky AS expires_at,
       lead(ngaycapsodangky) OVER w AS next_issued_at,
       epoch_us(lead(ngaycapsodangky) OVER w - ngayhethansodangky) / 86400e6 AS gap_days
FROM p WINDOW w AS (PARTITION BY sodangky ORDER BY ngaycapsodangky, ngayhethansodangky NULLS LAST)
