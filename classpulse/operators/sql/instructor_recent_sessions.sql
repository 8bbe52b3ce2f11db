SELECT instructor, course, started_at, strftime(started_at, '%d/%m %H:%M') AS label, mean, responses,
       CAST(row_number() OVER (PARTITION BY instructor ORDER BY started_at DESC, course) AS BIGINT) AS position
FROM (SELECT instructor, course, started_at, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
             CAST(count(*) AS BIGINT) AS responses
      FROM clean WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00' GROUP BY instructor, course, started_at)
