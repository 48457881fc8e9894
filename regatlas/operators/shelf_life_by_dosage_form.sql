-- Shelf life in months ('36 tháng') per exact dosage form.
WITH s AS (
  SELECT dangbaoche, TRY_CAST(NULLIF(regexp_extract(tuoitho, '^\s*([0-9]{1,4})\s*tháng\s*$', 1), '') AS INT) AS m
  FROM pharmaceutical_data)
SELECT dangbaoche AS dosage_form, CAST(count(*) AS BIGINT) AS registrations, CAST(count(m) AS BIGINT) AS with_shelf_life,
       CAST(avg(m) AS DOUBLE) AS mean_months, min(m) AS min_months, max(m) AS max_months
FROM s GROUP BY 1
