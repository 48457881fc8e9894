-- Records with exact reloads removed.
SELECT DISTINCT * FROM pharmaceutical_data
