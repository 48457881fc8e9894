-- Records per category code and manufacturing origin, with the category name.
SELECT phanloaithuocenum AS category_code,
       CASE phanloaithuocenum WHEN 1 THEN 'Hóa dược' WHEN 2 THEN 'Dược liệu' WHEN 3 THEN 'Vắc xin'
            WHEN 4 THEN 'Sinh phẩm' WHEN 5 THEN 'Nguyên liệu làm thuốc' WHEN 6 THEN 'Thuốc gia công'
            WHEN 7 THEN 'Thuốc chuyển giao công nghệ' ELSE 'Không xác định' END AS category_name,
       CASE WHEN nuocsanxuat = 'Việt Nam' THEN 'Trong nước' ELSE 'Nước ngoài' END AS manufacturing_origin,
       CAST(count(*) AS BIGINT) AS registration_count
FROM pharmaceutical_data
WHERE phanloaithuocenum IS NOT NULL AND nuocsanxuat IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 3
