-- Ten manufacturers with most records per registrant origin; ties by name, null last.
WITH counts AS (
  SELECT tencongtysanxuat AS manufacturer,
         CASE WHEN lower(nuocdangky) = 'việt nam' THEN 'Trong nước' ELSE 'Nước ngoài' END AS registrant_origin,
         CAST(count(*) AS BIGINT) AS registration_count
  FROM pharmaceutical_data GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY registrant_origin
                                    ORDER BY registration_count DESC, manufacturer ASC NULLS LAST) AS BIGINT) AS rank
  FROM counts
)
SELECT manufacturer, registrant_origin, registration_count, rank FROM ranked WHERE rank <= 10
