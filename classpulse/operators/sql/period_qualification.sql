SELECT instructor, mean, sessions, mean >= 4.8 AND sessions >= 2 AS in_top, mean < 4.8 AND sessions >= 2 AS in_low
FROM (SELECT instructor, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
             CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions
      FROM clean GROUP BY instructor)
