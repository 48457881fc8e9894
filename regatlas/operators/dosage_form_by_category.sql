-- Records per category code and exact dosage form.
SELECT phanloaithuocenum AS category_code, dangbaoche AS dosage_form, CAST(count(*) AS BIGINT) AS registrations
FROM pharmaceutical_data WHERE phanloaithuocenum IS NOT NULL GROUP BY 1, 2
