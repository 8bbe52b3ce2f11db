SELECT * FROM clean
WHERE instructor IN (SELECT instructor FROM clean GROUP BY instructor HAVING count(DISTINCT meeting_id) >= 20)
