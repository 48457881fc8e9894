-- Dimension rows whose exact pair no registration names.
SELECT a.id, a.diachisanxuat, a.nuocsanxuat FROM manufacturing_addresses a
WHERE NOT EXISTS (SELECT 1 FROM pharmaceutical_data r
                  WHERE r.diachisanxuat = a.diachisanxuat AND r.nuocsanxuat = a.nuocsanxuat)
