WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS as_of
  FROM generate_series(TIMESTAMP '2008-01-01', TIMESTAMP '2025-08-01', INTERVAL 1 MONTH) AS t(m)
)
SELECT as_of,
  count(sodangky) AS registrations,
  count(*) FILTER (ngayhethansodangky > as_of) AS valid,
  count(*) FILTER (ngayhethansodangky <= as_of) AS expired,
  count(*) FILTER (ngayhethansodangky > as_of AND ngayhethansodangky <= as_of + INTERVAL 6 MONTH) AS expiring
FROM months LEFT JOIN pharmaceutical_data ON loaded_at < as_of + INTERVAL 1 DAY
GROUP BY as_of
