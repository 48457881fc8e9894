-- Stored geocode rows whose id is not in the dimension.
SELECT g.* FROM geocoded_addresses g
WHERE NOT EXISTS (SELECT 1 FROM manufacturing_addresses a WHERE a.id = g.address_id)
