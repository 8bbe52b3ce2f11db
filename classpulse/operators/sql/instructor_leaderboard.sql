SELECT CAST(row_number() OVER (ORDER BY mean DESC, instructor) AS BIGINT) AS rank, instructor, mean, sessions
FROM (SELECT instructor, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
             CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean GROUP BY instructor HAVING count(DISTINCT meeting_id) >= 20)
