SELECT instructor,
       arg_min(course, pos) AS best_course, arg_min(mean, pos) AS best_mean,
       arg_max(course, pos) AS worst_course, arg_max(mean, pos) AS worst_mean
FROM (SELECT instructor, course, mean, row_number() OVER (PARTITION BY instructor ORDER BY mean DESC, course) AS pos
      FROM (SELECT instructor, course, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean
            FROM clean GROUP BY instructor, course))
GROUP BY instructor
