-- Dimension rows without any stored geocode row.
SELECT a.id AS address_id, a.diachisanxuat, a.nuocsanxuat FROM manufacturing_addresses a
WHERE NOT EXISTS (SELECT 1 FROM geocoded_addresses g WHERE g.address_id = a.id)
