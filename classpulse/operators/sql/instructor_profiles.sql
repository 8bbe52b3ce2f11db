stats AS (
  SELECT instructor, min(role) AS role, CAST(count(DISTINCT meeting_id) AS BIGINT) AS sessions,
         round_even(avg(instructor_grade) * 100, 0) / 100 AS mean,
         CAST(count(DISTINCT meeting_id) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') AS BIGINT) AS sessions_30d,
         round_even(avg(instructor_grade) FILTER (WHERE started_at >= TIMESTAMP '2024-05-31 12:00:00') * 100, 0) / 100 AS mean_30d
  FROM clean GROUP BY instructor
),
ranks AS (
  SELECT instructor, CAST(row_number() OVER (ORDER BY mean DESC, instructor) AS BIGINT) AS rank
  FROM stats WHERE sessions >= 20
),
ranks_30d AS (
  SELECT instructor, CAST(row_number() OVER (ORDER BY mean_30d DESC, instructor) AS BIGINT) AS rank_30d
  FROM stats WHERE sessions_30d > 0
),
pairs AS (
  SELECT instructor, course, row_number() OVER (PARTITION BY instructor ORDER BY mean DESC, course) AS pos
  FROM (SELECT instructor, course, round_even(avg(instructor_grade) * 100, 0) / 100 AS mean FROM clean GROUP BY instructor, course)
),
best_worst AS (
  SELECT instructor, arg_min(course, pos) AS best_course, arg_max(course, pos) AS worst_course FROM pairs GROUP BY instructor
)
SELECT s.instructor, s.role, s.sessions, s.mean, r.rank, s.sessions_30d, s.mean_30d, r30.rank_30d,
       b.best_course, b.worst_course
FROM stats s LEFT JOIN ranks r USING (instructor) LEFT JOIN ranks_30d r30 USING (instructor) LEFT JOIN best_worst b USING (instructor)
