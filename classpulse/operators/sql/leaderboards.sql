SELECT 'instructor' AS board, CAST(row_number() OVER (ORDER BY mean DESC, name) AS BIGINT) AS rank, name, mean, sessions
FROM (SELECT instructor AS name, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean, CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean GROUP BY instructor HAVING count(DISTINCT meeting_id) >= 20)
UNION ALL
SELECT 'instructor_30d', CAST(row_number() OVER (ORDER BY mean DESC, name) AS BIGINT), name, mean, sessions
FROM (SELECT instructor AS name, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean, CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00' GROUP BY instructor)
UNION ALL
SELECT 'course', CAST(row_number() OVER (ORDER BY mean DESC, name) AS BIGINT), name, mean, sessions
FROM (SELECT course AS name, round_even(avg(content_grade) * 100, 0) / 100 AS mean, CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean GROUP BY course HAVING count(DISTINCT meeting_id) >= 20)
UNION ALL
SELECT 'course_30d', CAST(row_number() OVER (ORDER BY mean DESC, name) AS BIGINT), name, mean, sessions
FROM (SELECT course AS name, round_even(avg(content_grade) * 100, 0) / 100 AS mean, CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00' GROUP BY course)
