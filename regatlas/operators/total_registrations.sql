-- Records carrying a registration number, duplicates included.
SELECT CAST(count(sodangky) AS BIGINT) AS total_count FROM pharmaceutical_data
