-- Records per kind of date problem.
SELECT kind, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'missing_issue' AS kind, count(*) FILTER (WHERE ngaycapsodangky IS NULL) AS rows FROM pharmaceutical_data
  UNION ALL SELECT 'missing_expiry', count(*) FILTER (WHERE ngayhethansodangky IS NULL) FROM pharmaceutical_data
  UNION ALL SELECT 'expires_before_issue', count(*) FILTER (WHERE ngayhethansodangky < ngaycapsodangky) FROM pharmaceutical_data
  UNION ALL SELECT 'issued_after_loaded', count(*) FILTER (WHERE ngaycapsodangky > loaded_at) FROM pharmaceutical_data
  UNION ALL SELECT 'validity_over_five_years',
                   count(*) FILTER (WHERE ngayhethansodangky > ngaycapsodangky + INTERVAL 5 YEAR) FROM pharmaceutical_data)
