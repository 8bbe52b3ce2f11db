SELECT instructor, course, mean, sessions,
       CAST(row_number() OVER (PARTITION BY instructor ORDER BY mean DESC, course) AS BIGINT) AS position
FROM (SELECT instructor, course, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
             CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean GROUP BY instructor, course)
