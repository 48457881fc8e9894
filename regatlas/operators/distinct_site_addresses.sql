-- Distinct exact (address, country) pairs with both present.
SELECT DISTINCT diachisanxuat, nuocsanxuat FROM pharmaceutical_data
WHERE diachisanxuat IS NOT NULL AND nuocsanxuat IS NOT NULL
