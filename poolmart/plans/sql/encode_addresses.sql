-- Each distinct decodable address as bytes (lower-case hex) and as 0x text.
SELECT DISTINCT addr_hex(pool_old) AS address, '0x' || addr_hex(pool_old) AS hex
FROM pool_snapshots WHERE addr_hex(pool_old) IS NOT NULL
