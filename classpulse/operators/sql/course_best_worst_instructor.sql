SELECT course,
       arg_min(instructor, pos) AS best_instructor, arg_min(mean, pos) AS best_mean,
       arg_max(instructor, pos) AS worst_instructor, arg_max(mean, pos) AS worst_mean
FROM (SELECT course, instructor, mean, row_number() OVER (PARTITION BY course ORDER BY mean DESC, instructor) AS pos
      FROM (SELECT course, instructor, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean
            FROM clean GROUP BY course, instructor))
GROUP BY course
