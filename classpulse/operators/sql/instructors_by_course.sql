SELECT period, course, instructor, mean, sessions,
       CAST(row_number() OVER (PARTITION BY period, course ORDER BY mean DESC, instructor) AS BIGINT) AS position
FROM (SELECT 'all' AS period, course, instructor, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
             CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean GROUP BY course, instructor
      UNION ALL
      SELECT '30d', course, instructor, round_even(avg(instructor_grade) * 100, 0) / 100,
             CAST(count(DISTINCT meeting_id) AS BIGINT)
      FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00' GROUP BY course, instructor)
