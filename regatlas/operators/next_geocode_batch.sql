-- The fifty pending addresses with the lowest ids.
SELECT a.id AS address_id, a.diachisanxuat, a.nuocsanxuat FROM manufacturing_addresses a
WHERE NOT EXISTS (SELECT 1 FROM geocoded_addresses g WHERE g.address_id = a.id) AND a.id > 0
ORDER BY a.id LIMIT 50
