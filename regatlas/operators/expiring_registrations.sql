-- Whole records valid on the reporting date that expire within six calendar months.
SELECT * FROM pharmaceutical_data
WHERE ngayhethansodangky > TIMESTAMP '2025-08-31 00:00:00'
  AND ngayhethansodangky <= TIMESTAMP '2026-02-28 00:00:00'
