-- Every record with both origin labels and the category name.
SELECT *, CASE WHEN lower(nuocdangky) = 'việt nam' THEN 'Trong nước' ELSE 'Nước ngoài' END AS registrant_origin,
       CASE WHEN nuocsanxuat IS NULL THEN NULL WHEN nuocsanxuat = 'Việt Nam' THEN 'Trong nước' ELSE 'Nước ngoài' END
         AS manufacturing_origin,
       CASE WHEN phanloaithuocenum IS NULL THEN NULL WHEN phanloaithuocenum = 1 THEN 'Hóa dược'
            WHEN phanloaithuocenum = 2 THEN 'Dược liệu' WHEN phanloaithuocenum = 3 THEN 'Vắc xin'
            WHEN phanloaithuocenum = 4 THEN 'Sinh phẩm' WHEN phanloaithuocenum = 5 THEN 'Nguyên liệu làm thuốc'
            WHEN phanloaithuocenum = 6 THEN 'Thuốc gia công' WHEN phanloaithuocenum = 7 THEN 'Thuốc chuyển giao công nghệ'
            ELSE 'Không xác định' END AS category_name
FROM pharmaceutical_data
