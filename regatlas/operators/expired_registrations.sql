-- Whole records expired at midnight of the reporting date.
SELECT * FROM pharmaceutical_data
WHERE ngayhethansodangky IS NOT NULL AND ngayhethansodangky <= TIMESTAMP '2025-08-31 00:00:00'
