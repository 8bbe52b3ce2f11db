SELECT CAST(row_number() OVER (ORDER BY mean DESC, course) AS BIGINT) AS rank, course, mean, sessions
FROM (SELECT course, round_even(avg(content_grade) * 100, 0) / 100 AS mean,
             CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean GROUP BY course HAVING count(DISTINCT meeting_id) >= 10)
