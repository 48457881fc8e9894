-- Pending addresses with the number of registrations naming their exact pair.
SELECT a.id AS address_id, a.diachisanxuat, a.nuocsanxuat,
       CAST((SELECT count(*) FROM pharmaceutical_data r
             WHERE r.diachisanxuat = a.diachisanxuat AND r.nuocsanxuat = a.nuocsanxuat) AS BIGINT) AS registrations
FROM manufacturing_addresses a
WHERE NOT EXISTS (SELECT 1 FROM geocoded_addresses g WHERE g.address_id = a.id)
