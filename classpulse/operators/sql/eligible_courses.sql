SELECT * FROM clean
WHERE course IN (SELECT course FROM clean GROUP BY course HAVING count(DISTINCT meeting_id) >= 10)
