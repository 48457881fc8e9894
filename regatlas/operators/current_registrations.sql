-- The latest record per registration number.
SELECT sodangky, tenthuoc, hoatchat, dangbaoche, dongoi, ngaycapsodangky, ngayhethansodangky, congtydangky, nuocdangky, tencongtysanxuat, diachisanxuat, nuocsanxuat, phanloaithuocenum, tieuchuan, tuoitho, soquyetdinh, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sodangky ORDER BY ngaycapsodangky DESC NULLS LAST, loaded_at DESC NULLS LAST,
    sodangky DESC NULLS LAST, tenthuoc DESC NULLS LAST, hoatchat DESC NULLS LAST, dangbaoche DESC NULLS LAST, dongoi DESC NULLS LAST, ngaycapsodangky DESC NULLS LAST, ngayhethansodangky DESC NULLS LAST, congtydangky DESC NULLS LAST, nuocdangky DESC NULLS LAST, tencongtysanxuat DESC NULLS LAST, diachisanxuat DESC NULLS LAST, nuocsanxuat DESC NULLS LAST, phanloaithuocenum DESC NULLS LAST, tieuchuan DESC NULLS LAST, tuoitho DESC NULLS LAST, soquyetdinh DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
  FROM pharmaceutical_data WHERE sodangky IS NOT NULL) WHERE rn = 1
