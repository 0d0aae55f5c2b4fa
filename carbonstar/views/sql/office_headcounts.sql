SELECT office, count(DISTINCT id_personnel) AS employees FROM listed_staff GROUP BY office
