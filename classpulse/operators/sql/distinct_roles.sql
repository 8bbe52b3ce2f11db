SELECT CAST(row_number() OVER (ORDER BY role) AS BIGINT) AS position, role
FROM (SELECT DISTINCT role FROM clean WHERE role IS NOT NULL)
